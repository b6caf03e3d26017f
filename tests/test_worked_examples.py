"""Test small cases against hand-calculated results, covering ties, boundary values and nulls."""

import math

import pytest
from pyspark.sql.functions import col

from kerbwatch.operators import drift, evaluation, rates
from kerbwatch.session import create_small_dataframe
from tests.support import column, table


def collect_approx_rows(df, *columns) -> list[tuple]:
    return [
        pytest.approx(tuple(row))
        for row in df.select(*columns).orderBy(*columns).collect()
    ]


def test_rates_count_null_severities_in_denominator_and_drop_null_keys(spark):
    rows = [
        (8, 20, 1),
        (8, 20, 2),
        (8, 20, 3),
        (8, 20, None),
        (17, 60, 1),
        (17, 60, 3),
        (23, 60, 1),
        (23, None, 3),
    ]
    collisions_df = create_small_dataframe(
        spark,
        [*rows, (None, 60, 1)],
        "hour int, speed_limit int, collision_severity int",
    )
    assert collect_approx_rows(
        rates.hourly_fatal_rate(collisions_df),
        "hour",
        "fatal_pct",
        "is_peak",
        "is_deadliest",
    ) == [
        (8, 25, True, False),
        (17, 50, False, True),
        (23, 50, False, False),
    ]
    rates_df = rates.severity_rates_by(collisions_df, "speed_limit")
    assert collect_approx_rows(rates_df, *rates_df.columns) == [
        (20, 4, 25, 25),
        (60, 4, 75, 0),
    ]
    limit = col("speed_limit")
    ratios_df = rates.fatal_rate_ratios(
        collisions_df,
        {"a": (limit == 60, limit == 20), "b": (limit == 60, limit == 70)},
    )
    assert column(ratios_df, "rate_ratio") == [3, None]


def test_classifier_metrics_and_auc_with_tied_scores(spark):
    predictions_df = create_small_dataframe(
        spark,
        [
            ("m", 0, 1, 0.4, 0.5, 0.1),
            ("m", 1, 1, 0.4, 0.5, 0.1),
            ("m", 2, 2, 0.1, 0.2, 0.7),
            ("m", 2, 1, 0.3, 0.6, 0.1),
            ("m", None, 0, 0.9, 0.1, 0.0),
        ],
        "model_name string, actual int, prediction int, p_fatal double, p_serious double, p_slight double",
    )
    metrics_df = evaluation.compute_overall_metrics(
        evaluation.count_outcomes(predictions_df)
    )
    # F1 by class: 0, 1/2 and 2/3. Precision by class: 0, 1/3 and 1.
    assert collect_approx_rows(
        metrics_df, "accuracy", "f1_weighted", "f1_macro", "precision_weighted"
    ) == [(1 / 2, 11 / 24, 7 / 18, 7 / 12)]
    auc_df = evaluation.roc_auc(predictions_df)
    assert collect_approx_rows(
        auc_df, "auc_fatal", "auc_serious", "auc_slight", "auc_weighted"
    ) == [(5 / 6, 1 / 2, 3 / 4, 17 / 24)]


def test_ks_statistic_handles_ties_and_requires_ten_values(spark):
    baseline_df = create_small_dataframe(
        spark, [(1, 1)] * 8 + [(2, 1)] * 2, "x int, few int"
    )
    current_df = create_small_dataframe(
        spark, [(1, None)] * 2 + [(2, 1)] * 8 + [(None, 1)], "x int, few int"
    )
    # z squared is 0.36 * 5, so the p-value series begins with 2 * exp(-3.6) - 2 * exp(-14.4).
    drift_df = drift.run_drift_tests(baseline_df, current_df, ["x", "few"])
    assert collect_approx_rows(
        drift_df, "feature", "ks_statistic", "p_value", "drifted"
    ) == [
        ("few", None, None, None),
        ("x", 0.6, 0.054646, False),
    ]
