"""Tests for data cleaning and feature engineering on small, hand-written inputs."""

import math

from kerbwatch.operators import cleaning, features, profiling
from kerbwatch.sources.readers import Records
from tests.support import assert_same_rows, column, collect_by_key, collect_rows, table


def test_missing_codes_become_null_in_numeric_columns_only(spark):
    raw_df = spark.createDataFrame(
        [("-1", -1, -1.0, -9), ("a", 30, math.nan, -1)],
        "key string, `a b` int, lon double, n bigint",
    )
    assert cleaning.nullify_missing_codes(raw_df).dtypes == raw_df.dtypes
    assert cleaning.nullify_missing_codes(raw_df).collect() == [
        ("-1", None, None, -9),
        ("a", 30, None, None),
    ]
    assert cleaning.nullify_missing_codes(raw_df, -9).first() == ("-1", -1, -1.0, None)
    assert cleaning.nullify_missing_codes(raw_df, exclude=["lon"]).first().lon == -1.0


def test_parse_dates_extracts_hour_month_and_iso_week(spark):
    rows = [
        ("15/01/2024", "08:30"),
        ("1/6/2024", "14:0"),
        ("30/12/2024", "23:59"),
        ("1/1/2024", "24:00"),
    ]
    parsed_df = cleaning.parse_dates(
        spark.createDataFrame(rows, "date string, time string")
    )
    assert parsed_df.select("hour", "month", "week").collect() == [
        (8, 1, 3),
        (14, 6, 22),
        (23, 12, 1),
        (None, None, None),
    ]
    assert_same_rows(cleaning.parse_dates(parsed_df), parsed_df)


def test_labels_are_unchanged_when_code_list_exceeds_inline_limit(spark, monkeypatch):
    entries = [
        {"field_name": "road_type", "code": code, "label": f"type {code}"}
        for code in range(4)
    ]
    entries.insert(0, {"field_name": "road_type", "code": 99, "label": None})
    df = spark.createDataFrame(
        [(1, 1), (99, 1), (None, 1)], "road_type int, vehicle_type int"
    )
    inlined_df = cleaning.CodeList(table(spark, "code_labels", entries)).add_labels(df)
    assert column(inlined_df, "road_type_label") == ["type 1", "Unknown", "Unknown"]
    assert column(inlined_df, "vehicle_type_label") == ["Unknown"] * 3
    monkeypatch.setattr(cleaning, "INLINE_CODES", 2)
    assert_same_rows(
        cleaning.CodeList(table(spark, "code_labels", entries)).add_labels(df),
        inlined_df,
    )


def test_drops_constant_columns_and_casts_whole_doubles_to_integers(spark):
    df = spark.createDataFrame(
        [("k", 2024, None, 1, 2.0, 2.5, 1e30), ("k", 2024, None, None, None, 3.0, 1.0)],
        "collision_index string, year int, gone int, partly int, whole double, half double, huge double",
    )
    assert profiling.cast_whole_numbers(profiling.drop_constant_columns(df)).dtypes == [
        ("collision_index", "string"),
        ("partly", "int"),
        ("whole", "bigint"),
        ("half", "double"),
        ("huge", "double"),
    ]


def test_row_features_for_low_risk_high_risk_and_all_null_collisions(spark):
    low_risk = dict(
        date="5/2/2024", time="8:00", day_of_week=2, speed_limit=30, junction_detail=0
    )
    high_risk = dict(
        date="7/12/2024", time="23:00", day_of_week=7, speed_limit=70, junction_detail=3
    )
    high_risk |= dict(urban_or_rural_area=2, light_conditions=6, weather_conditions=5)
    high_risk |= dict(road_surface_conditions=2, latitude=54.5, longitude=-1.5)
    features_df = features.add_row_features(
        cleaning.clean(table(spark, "collisions", [low_risk, high_risk, {}]))
    )
    expected = {
        "time_of_day": ["Morning", "Evening", None],
        "season": ["Winter", "Autumn", None],
        "speed_risk": ["Medium", "Very_High", None],
        "is_rush_hour": [1, 0, 0],
        "is_at_junction": [0, 1, 0],
        "weekend_night": [0, 1, 0],
        "dark_rural": [0, 1, 0],
        "danger_score": [0, 5, 0],
        "dist_from_center_km": [None, 111.0, None],
    }
    rows = collect_rows(features_df)
    assert {name: [row[name] for row in rows] for name in expected} == expected


def test_features_with_missing_source_columns_are_skipped(spark):
    partial_df = spark.createDataFrame(
        [("6:15", 60, 4)], "time string, speed_limit int, light_conditions int"
    )
    [row] = collect_rows(
        features.add_grid_bins(features.add_row_features(cleaning.clean(partial_df)))
    )
    assert (row["hour"], row["time_of_day"], row["is_night"], row["danger_score"]) == (
        6,
        "Night",
        0,
        2,
    )
    assert not {
        "season",
        "is_weekend",
        "dark_rural",
        "lat_bin",
        "dist_from_center_km",
    } & set(row)
    assert features.add_row_features(spark.range(1)).columns == ["id"]


def test_feature_matrix_distinguishes_missing_child_rows_from_null_values(spark):
    def make_table(name, *keyed_rows):
        return table(
            spark,
            name,
            [{"collision_index": key} | values for key, values in keyed_rows],
        )

    raw_records = Records(
        make_table("collisions", ("full", {}), ("blank", {}), ("alone", {})),
        make_table(
            "vehicles",
            ("full", {"age_of_driver": 3}),
            ("full", {"age_of_driver": 30}),
            ("x", {}),
        ),
        make_table(
            "casualties",
            ("full", {"age_of_casualty": -2}),
            ("blank", {"age_of_casualty": -1}),
        ),
    )
    matrix = collect_by_key(
        features.build_feature_matrix(raw_records.map(cleaning.clean)),
        "collision_index",
    )
    actual = {
        key: (row["avg_driver_age"], row["has_child_casualty"])
        for key, row in matrix.items()
    }
    assert actual == {"full": (23.0, 1), "blank": (None, 0), "alone": (None, None)}
