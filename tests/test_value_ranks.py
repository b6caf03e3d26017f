"""Test exact quantiles computed by sorting only the values near each quantile, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array

from kerbwatch.models import binning
from kerbwatch.operators import profiling
from kerbwatch.operators.ordering import with_running_sums
from tests.support import collect_by_key

N_ROWS = 6002
RANDOM = np.random.default_rng(0)
COLUMNS = {
    "spread": RANDOM.uniform(50, 52, N_ROWS),
    "negative": RANDOM.normal(-1000, 5, N_ROWS),
    "few_and_close": 1e9 + RANDOM.geometric(0.7, N_ROWS).clip(max=7),
    "extreme": RANDOM.choice([-3e40, -2e40, -0.0, 0.0, 5e-324, 1e40, 2e40], N_ROWS),
    "constant": np.full(N_ROWS, 0.1),
}


@pytest.fixture
def numbers(spark):
    return spark.createDataFrame(pa.table(COLUMNS)).repartition(3)


@pytest.fixture
def sorted_rows(monkeypatch):
    row_counts = []

    def running_sums_spy(df, *args):
        row_counts.append(df.count())
        return with_running_sums(df, *args)

    monkeypatch.setattr(profiling, "with_running_sums", running_sums_spy)
    return row_counts


def test_statistics_are_exact_without_full_sort(numbers, sorted_rows):
    stats = collect_by_key(profiling.describe_numeric_columns(numbers), "feature")
    for name, values in COLUMNS.items():
        quartiles = [stats[name][quartile] for quartile in profiling.QUARTILES]
        assert quartiles == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-15, abs=0
        )
        assert stats[name]["mean"] == pytest.approx(values.mean(), rel=1e-12)
        assert stats[name]["std"] == pytest.approx(values.std(ddof=1), rel=1e-10)
    assert sum(sorted_rows) < N_ROWS / 3


def test_bin_edges_are_exact_without_full_sort(numbers, sorted_rows):
    edges = binning._compute_bin_edges(
        numbers.select(array(*COLUMNS).alias("inputs")), len(COLUMNS), 8
    )
    for feature_edges, values in zip(
        edges, map(np.sort, COLUMNS.values()), strict=True
    ):
        upper_bounds = (
            values
            if len(set(values)) <= 8
            else values[np.ceil(np.arange(1, 9) * N_ROWS / 8).astype(int) - 1]
        )
        assert feature_edges == np.unique(upper_bounds)[:-1].tolist()
    assert sum(sorted_rows) < N_ROWS / 2
