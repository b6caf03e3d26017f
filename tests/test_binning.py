"""Tests for bin indices against ``np.searchsorted``. All test data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from kerbwatch.models import binning


@pytest.mark.parametrize("n_rows", [0, 1, 777])
def test_binning_matches_searchsorted_without_calling_it(n_rows, monkeypatch):
    edges = [[], [0.0], [-1.5, 2.0, 7.0], list(map(float, range(255)))]
    choices = [-np.inf, -1.5, -0.0, 0.5, 2, 7, 254, 255, np.inf, np.nan]
    values = np.random.default_rng(0).choice(choices, (n_rows, len(edges)))
    expected = [
        np.searchsorted(column_edges, column).tolist()
        for column_edges, column in zip(edges, values.T)
    ]
    inputs = pa.array(values.tolist(), pa.list_(pa.float64()))
    monkeypatch.delattr(np, "searchsorted")
    bins = binning.bin_inputs(inputs, edges)
    assert bins.dtype == np.uint8 and bins.tolist() == expected
