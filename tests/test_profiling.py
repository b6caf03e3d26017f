"""Tests for column profiles computed from value counts. All test data is synthetic."""

import math

import pytest
from pyspark.sql.functions import avg, count, count_distinct, stddev_samp

from kerbwatch.operators.profiling import profile_columns
from tests.support import collect_by_key


def test_profile_uses_value_counts_and_matches_builtin_aggregates(spark, capsys):
    columns = {
        "far_from_zero": "1e6D + id % 7",
        "constant": "0.1D",
        "single": "if(id = 3, 2D, NULL)",
        "empty": "double(NULL)",
        "infinite": "if(id = 3, double('inf'), 1D)",
        "whole": "nullif(id % 5, 2)",
    }
    df = spark.range(50).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    profile_columns(df).explain()
    assert "partial_stddev" not in capsys.readouterr().out
    profile = collect_by_key(profile_columns(df), "column_name")
    for name in columns:
        expected = df.agg(
            count(name), count_distinct(name), avg(name), stddev_samp(name)
        ).first()
        actual = [
            profile[name][metric] for metric in ("non_null", "n_unique", "mean", "std")
        ]
        assert actual == [
            None if value is None else pytest.approx(value, rel=1e-9, nan_ok=True)
            for value in expected
        ]
        assert profile[name]["null_count"] == 50 - expected[0]
    assert profile["constant"]["std"] == 0 and math.isnan(profile["infinite"]["std"])
