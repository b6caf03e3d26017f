"""Tests that approximate queries match exact results within their documented error bounds."""

import math

import numpy as np
import pytest

from kerbwatch.queries import monitoring, quality
from kerbwatch.queries.monitoring_sql import (
    build_drift_tests_sql,
    build_drift_samples_sql,
)
from kerbwatch.sources.readers import Records
from kerbwatch.sources.schemas import TABLE_SCHEMAS, TEXT
from tests.support import data_folder, collect_by_key, read_rows, run_sql


@pytest.fixture(params=["shared", "awkward", "empty"])
def folder(request):
    if request.param == "shared":
        return data_folder("sf0.01")
    return request.getfixturevalue(f"{request.param}_folder")


def non_missing_column_values(folder: str):
    """Yield (table name, field, row count, values) for each column, excluding null, -1 and NaN values."""
    for table_name in Records._fields:
        rows = read_rows(folder, table_name)
        for field in TABLE_SCHEMAS[table_name]:
            values = (row[field.name] for row in rows)
            yield table_name, field, len(rows), [
                v for v in values if v not in (None, -1) and v == v
            ]


def test_distinct_counts(spark, folder):
    actual = collect_by_key(
        quality.column_profile_approx(spark, folder), "table_name", "column_name"
    )
    assert len(actual) == 65
    for table_name, field, n_rows, values in non_missing_column_values(folder):
        row = actual[table_name, field.name]
        n_distinct = len(set(values))
        assert (row["non_null"], row["null_count"]) == (
            len(values),
            n_rows - len(values),
        )
        assert abs(row["approx_unique"] - n_distinct) <= 0.05 * n_distinct
        assert row["approx_unique"] <= len(values)


def test_quartiles(spark, folder):
    actual = collect_by_key(
        quality.baseline_quantiles_approx(spark, folder), "table_name", "feature"
    )
    assert len(actual) == 54
    for table_name, field, _, values in non_missing_column_values(folder):
        if field.dataType == TEXT:
            continue
        row = actual[table_name, field.name]
        finite = np.array([v for v in values if math.isfinite(v)])
        min_max = min(finite, default=None), max(finite, default=None)
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            len(finite),
            *min_max,
        )
        for quartile, probability in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            assert (row[quartile] is None) == (len(finite) == 0)
            assert (finite < row[quartile]).sum() <= (probability + 0.01) * len(
                finite
            ) + 1
            assert (finite <= row[quartile]).sum() >= (probability - 0.01) * len(
                finite
            ) - 1


def test_weekly_drift(spark, folder):
    actual = collect_by_key(
        monitoring.weekly_drift_approx(spark, folder), "week_start", "feature"
    )
    expected_rows = run_sql(
        build_drift_tests_sql(
            build_drift_samples_sql("date_trunc('week', logged_at)::DATE")
        ),
        folder,
    )
    assert len(actual) == len(expected_rows)
    for expected in expected_rows:
        row = actual[expected["part"], expected["feature"]]
        assert (row["n_reference"], row["n_current"]) == (
            expected["n_reference"],
            expected["n_current"],
        )
        assert row["ks_estimate"] == pytest.approx(expected["ks_statistic"], abs=0.005)
