"""Tests for column expressions, evaluated on literal values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import hour, lit

from kerbwatch.functions import dates, geo, numbers
from kerbwatch.functions.statistics import kolmogorov_p_value


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def lits(*values):
    return [
        lit(value).cast("double") if value is None else lit(value) for value in values
    ]


def test_flag_maps_null_to_zero_and_clip_preserves_null(evaluate):
    values = lits(None, 10, 60, 200)
    assert evaluate(*(numbers.flag(value >= 60) for value in values)) == [0, 0, 1, 1]
    assert evaluate(*(numbers.clip(value, 16, 100) for value in values)) == [
        None,
        16,
        60,
        100,
    ]


def test_exact_halves_round_to_even(evaluate):
    pairs = [(23, 80), (1, 16), (3, 16), (1, 0)]
    assert evaluate(*(numbers.percent(*lits(*pair), 1) for pair in pairs)) == [
        28.8,
        6.2,
        18.8,
        None,
    ]
    rounded = evaluate(
        *(numbers.round_half_even(value, 2) for value in lits(0.125, 0.375, -1e-9))
    )
    assert [str(value) for value in rounded] == ["0.12", "0.38", "0.0"]


def test_equal_width_bins_are_closed_on_the_right(evaluate):
    values = lits(50.0, 50.1, 50.100001, 50.3, 51.95, 52.0, None)
    bins = [numbers.equal_width_bin(value, *lits(50.0, 52.0), 20) for value in values]
    assert evaluate(*bins) == [0, 0, 1, 2, 19, 19, None]
    assert evaluate(numbers.equal_width_bin(*lits(7.0, 7.0, 7.0), 20)) == [9]


@pytest.mark.parametrize(
    ("pattern", "good", "bad"),
    [
        (
            "d/M/yyyy",
            ["29/2/2024", "29/02/2024"],
            ["29/2/2023", "029/2/2024", "29/2/24", ""],
        ),
        ("yyyy-MM-dd", ["2024-02-29"], ["2024-2-29", "29/02/2024", "2024-02-29 "]),
        ("d MMM yyyy", ["29 Feb 2024"], ["29 Foo 2024"]),
    ],
)
def test_dates_must_match_their_pattern_exactly(evaluate, pattern, good, bad):
    parsed = evaluate(*(dates.parse_date(text, pattern) for text in lits(*good, *bad)))
    assert parsed == [date(2024, 2, 29)] * len(good) + [None] * len(bad)


def test_local_timestamps_ignore_session_time_zone(spark, evaluate):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        dst_gap_time = dates.combine_date_and_time(
            dates.parse_date(lit("31/3/2024"), "d/M/yyyy"), lit("1:30")
        )
        assert evaluate(
            dst_gap_time, hour(dst_gap_time), dates.week_start(dst_gap_time)
        ) == [
            datetime(2024, 3, 31, 1, 30),
            1,
            date(2024, 3, 25),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_great_circle_distance(evaluate):
    london = lits(51.5074, -0.1278)
    manchester = lits(53.4808, -2.2426)
    forward_km, reverse_km, same_point_km, antipode_km, null_input_km = evaluate(
        geo.great_circle_km(*london, *manchester),
        geo.great_circle_km(*manchester, *london),
        geo.great_circle_km(*london, *london),
        geo.great_circle_km(*lits(10.0, 20.0, -10.0, -160.0)),
        geo.great_circle_km(*london, *lits(None, 1.0)),
    )
    assert forward_km == reverse_km == pytest.approx(261.98, abs=0.01)
    assert (same_point_km, antipode_km, null_input_km) == (
        0,
        pytest.approx(math.pi * 6371),
        None,
    )


def test_kolmogorov_p_value_matches_tabulated_critical_values(evaluate):
    # With 200 values in each sample, z is ten times the KS statistic.
    ks_statistics = lits(0.0, 0.001, 0.082757, 0.122385, 0.135810, 0.162762, 1.0)
    p_values = evaluate(
        *(kolmogorov_p_value(statistic, *lits(200, 200)) for statistic in ks_statistics)
    )
    assert p_values == pytest.approx([1, 1, 0.5, 0.1, 0.05, 0.01, 0], abs=1e-5)
