"""Feature engineering for cleaned collisions, producing a matrix with one row per collision.

Each feature is declared once with its source columns. The same definitions apply to stored
collisions, scoring requests and scenarios; a feature is skipped if a source column is missing.
"""

import operator
from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit

from kerbwatch.functions.dates import parse_hour, cyclical_cos, cyclical_sin
from kerbwatch.functions.geo import km_from_centre
from kerbwatch.functions.numbers import equal_width_bin, finite_or_null, flag, bin_label
from kerbwatch.functions.severity import FATAL, SERIOUS
from kerbwatch.operators.cleaning import CodeList
from kerbwatch.operators.joins import shuffled
from kerbwatch.session import set_default_huge_method_limit
from kerbwatch.sources.readers import Records
from kerbwatch.sources.schemas import KEY

# Bin edges and a label for each interval (edge, next edge].
TIME_OF_DAY = ((-1, 6, 12, 18, 24), ("Night", "Morning", "Afternoon", "Evening"))
SEASON = ((0, 3, 6, 9, 12), ("Winter", "Spring", "Summer", "Autumn"))
SPEED_RISK = ((0, 20, 40, 60, 100), ("Low", "Medium", "High", "Very_High"))

# The codes and thresholds that define each condition.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)
NIGHT_FROM, NIGHT_UNTIL = 22, 5
WEEKEND_DAYS = (1, 7)
HIGH_SPEED_MPH = 60
URBAN_AREA, RURAL_AREA = 1, 2
SINGLE_CARRIAGEWAY = 6
NO_JUNCTION = 0
MAJOR_ROADS = (1, 2, 3)
DARKNESS = (4, 5, 6, 7)
ADVERSE_WEATHER = (2, 3, 5, 6, 7)
RAIN = (2, 5)
WET_SURFACES = (2, 3, 4, 5)
TWO_WHEELERS = (1, 2, 3, 4, 5, 23, 97)
HEAVY_GOODS = (20, 21, 22)
PEDAL_CYCLE = 1
DRIVER_OR_RIDER, PEDESTRIAN = 1, 3
CHILD_UNDER, ELDERLY_FROM = 16, 65

DANGER_FLAGS = (
    "is_dark",
    "is_adverse_weather",
    "is_wet_surface",
    "is_high_speed",
    "is_rural",
)
GRID_BINS = 20
GRID_AXES = {"lat_bin": "latitude", "lon_bin": "longitude"}


class Feature(NamedTuple):
    """A named expression, built from the columns in ``sources``."""

    name: str
    sources: list[str]
    build: Callable[..., Column]


def _one_of(*codes: int) -> Callable[[Column], Column]:
    return lambda code: flag(code.isin(*codes))


def _any_of(*codes: int) -> Callable[[Column], Column]:
    return lambda code: F.max(flag(code.isin(*codes)))


def _count_of(target_code: int) -> Callable[[Column], Column]:
    return lambda code: count_if(code == target_code)


TEMPORAL_FEATURES = (
    Feature("time_of_day", ["hour"], lambda hour: bin_label(hour, *TIME_OF_DAY)),
    Feature("is_rush_hour", ["hour"], _one_of(*RUSH_HOURS)),
    Feature(
        "is_night",
        ["hour"],
        lambda hour: flag((hour >= NIGHT_FROM) | (hour <= NIGHT_UNTIL)),
    ),
    Feature("hour_sin", ["hour"], partial(cyclical_sin, period=24)),
    Feature("hour_cos", ["hour"], partial(cyclical_cos, period=24)),
    Feature("is_weekend", ["day_of_week"], _one_of(*WEEKEND_DAYS)),
    Feature("day_sin", ["day_of_week"], partial(cyclical_sin, period=7)),
    Feature("day_cos", ["day_of_week"], partial(cyclical_cos, period=7)),
    Feature("season", ["month"], lambda month: bin_label(month, *SEASON)),
    Feature("month_sin", ["month"], partial(cyclical_sin, period=12)),
    Feature("month_cos", ["month"], partial(cyclical_cos, period=12)),
)

ROAD_AND_WEATHER_FEATURES = (
    Feature("speed_risk", ["speed_limit"], lambda limit: bin_label(limit, *SPEED_RISK)),
    Feature(
        "is_high_speed", ["speed_limit"], lambda limit: flag(limit >= HIGH_SPEED_MPH)
    ),
    Feature("is_rural", ["urban_or_rural_area"], _one_of(RURAL_AREA)),
    Feature("is_single_carriageway", ["road_type"], _one_of(SINGLE_CARRIAGEWAY)),
    Feature(
        "is_at_junction",
        ["junction_detail"],
        lambda detail: flag(detail != NO_JUNCTION),
    ),
    Feature("is_major_road", ["first_road_class"], _one_of(*MAJOR_ROADS)),
    Feature("is_dark", ["light_conditions"], _one_of(*DARKNESS)),
    Feature("is_adverse_weather", ["weather_conditions"], _one_of(*ADVERSE_WEATHER)),
    Feature("is_raining", ["weather_conditions"], _one_of(*RAIN)),
    Feature("is_wet_surface", ["road_surface_conditions"], _one_of(*WET_SURFACES)),
)

DISTANCE_FEATURE = Feature(
    "dist_from_center_km",
    ["latitude", "longitude"],
    lambda latitude, longitude: km_from_centre(
        finite_or_null(latitude), finite_or_null(longitude)
    ),
)

INTERACTION_FEATURES = (
    Feature("dark_rural", ["is_dark", "is_rural"], operator.mul),
    Feature("high_speed_wet", ["is_high_speed", "is_wet_surface"], operator.mul),
    Feature("weekend_night", ["is_weekend", "is_night"], operator.mul),
    Feature("rural_high_speed", ["is_rural", "is_high_speed"], operator.mul),
)

VEHICLE_AGGREGATES = (
    Feature("avg_driver_age", ["age_of_driver"], avg),
    Feature("min_driver_age", ["age_of_driver"], F.min),
    Feature("max_engine_cc", ["engine_capacity_cc"], F.max),
    Feature("avg_vehicle_age", ["age_of_vehicle"], avg),
    Feature("has_motorcycle", ["vehicle_type"], _any_of(*TWO_WHEELERS)),
    Feature("has_hgv", ["vehicle_type"], _any_of(*HEAVY_GOODS)),
    Feature("has_pedestrian_cycle", ["vehicle_type"], _any_of(PEDAL_CYCLE)),
    Feature("escooter_involved", ["escooter_flag"], F.max),
    Feature(
        "skid_event", ["skidding_and_overturning"], lambda code: F.max(flag(code > 0))
    ),
)

CASUALTY_AGGREGATES = (
    Feature("avg_casualty_age", ["age_of_casualty"], avg),
    Feature("min_casualty_age", ["age_of_casualty"], F.min),
    Feature("pedestrian_count", ["casualty_class"], _count_of(PEDESTRIAN)),
    Feature("driver_casualty_count", ["casualty_class"], _count_of(DRIVER_OR_RIDER)),
    Feature(
        "has_child_casualty",
        ["age_of_casualty"],
        lambda age: flag(F.min(age) < CHILD_UNDER),
    ),
    Feature(
        "has_elderly_casualty",
        ["age_of_casualty"],
        lambda age: flag(F.max(age) >= ELDERLY_FROM),
    ),
    Feature("fatal_casualty_count", ["casualty_severity"], _count_of(FATAL)),
    Feature("serious_casualty_count", ["casualty_severity"], _count_of(SERIOUS)),
)


def _build_feature_expressions(
    df: DataFrame, features: Iterable[Feature]
) -> dict[str, Column]:
    available_columns = set(df.columns)
    return {
        feature.name: feature.build(*map(col, feature.sources))
        for feature in features
        if available_columns.issuperset(feature.sources)
    }


def add_temporal_features(df: DataFrame) -> DataFrame:
    """Add time-of-day, weekday and season features, deriving ``hour`` from ``time`` if missing."""
    if "time" in df.columns and "hour" not in df.columns:
        df = df.withColumn("hour", parse_hour(col("time")))
    return df.withColumns(_build_feature_expressions(df, TEMPORAL_FEATURES))


def add_road_features(df: DataFrame) -> DataFrame:
    """Add road and weather features, and a ``danger_score`` that sums the danger flags."""
    df = df.withColumns(_build_feature_expressions(df, ROAD_AND_WEATHER_FEATURES))
    danger_flags = [col(name) for name in DANGER_FLAGS if name in df.columns]
    return (
        df.withColumn("danger_score", reduce(operator.add, danger_flags))
        if danger_flags
        else df
    )


def add_interactions(df: DataFrame) -> DataFrame:
    """Add interaction flags for pairs of conditions that compound risk."""
    return df.withColumns(_build_feature_expressions(df, INTERACTION_FEATURES))


def add_distance(df: DataFrame) -> DataFrame:
    """Add the distance in kilometres from the country's centre."""
    return df.withColumns(_build_feature_expressions(df, [DISTANCE_FEATURE]))


def add_row_features(df: DataFrame) -> DataFrame:
    """Add all features that can be computed from a single row."""
    return add_interactions(add_distance(add_road_features(add_temporal_features(df))))


def add_grid_bins(df: DataFrame) -> DataFrame:
    """Add equal-width latitude and longitude bins over the DataFrame's coordinate range."""
    axes = {
        name: finite_or_null(col(axis))
        for name, axis in GRID_AXES.items()
        if axis in df.columns
    }
    if not axes:
        return df
    axis_bounds = df.agg(
        *(array(F.min(value), F.max(value)) for value in axes.values())
    ).first()
    return df.withColumns(
        {
            name: equal_width_bin(
                value, *(lit(bound).cast("double") for bound in bounds), GRID_BINS
            )
            for (name, value), bounds in zip(axes.items(), axis_bounds)
        }
    )


def add_child_aggregates(
    collisions: DataFrame, child_df: DataFrame, features: Iterable[Feature]
) -> DataFrame:
    """Add aggregates of each collision's vehicles or casualties; null if it has none.

    Child rows are aggregated to one row per key before the join, with partial aggregation before
    the shuffle, so a skewed key costs no more than any other.
    """
    aggregates = [
        expr.alias(name)
        for name, expr in _build_feature_expressions(child_df, features).items()
    ]
    if not aggregates:
        return collisions
    return collisions.join(
        shuffled(child_df.groupBy(KEY).agg(*aggregates)), KEY, "left"
    )


def build_feature_matrix(cleaned: Records, codes: CodeList | None = None) -> DataFrame:
    """Return the cleaned collisions with all features, plus labels if ``codes`` is provided.

    Row features and labels are added after the joins to keep rows narrow during the single shuffle.
    """
    set_default_huge_method_limit(cleaned.collisions.sparkSession)
    joined = add_child_aggregates(
        add_grid_bins(cleaned.collisions), cleaned.vehicles, VEHICLE_AGGREGATES
    )
    matrix = add_row_features(
        add_child_aggregates(joined, cleaned.casualties, CASUALTY_AGGREGATES)
    )
    return codes.add_labels(matrix) if codes else matrix
