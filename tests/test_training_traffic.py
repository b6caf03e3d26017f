"""Tests for the data that tree learners shuffle and serialize with tasks. All test data is synthetic."""

import re
from functools import partial

import numpy as np

from kerbwatch.models import binning, boosting
from kerbwatch.session import materialize
from kerbwatch.settings import BoostingSettings
from tests.test_tree_learners import INPUTS, LABELS, N_ROWS, make_training_df


def test_rows_are_binned_before_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(binning, "MAX_TASK_ROWS", N_ROWS // 4)
    monkeypatch.setattr(
        binning, "materialize", lambda df: df.explain("formatted") or materialize(df)
    )
    data = binning.BinnedRows(
        make_training_df(spark, INPUTS, LABELS), INPUTS.shape[1], seed=42
    )
    [shuffled_columns] = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert "bins" in shuffled_columns and "inputs" not in shuffled_columns

    blocks = data.blocks.collect()
    assert len(blocks) == 4 and min(len(block.labels) for block in blocks) > N_ROWS // 5
    stored = np.hstack([np.vstack([block.bins, block.labels]) for block in blocks])
    assert sorted(stored.T.tolist()) == sorted(
        np.column_stack([INPUTS, LABELS]).tolist()
    )


def test_fit_group_receives_only_its_own_trees(spark, monkeypatch):
    sent_keys = []

    def spy_partial(func, *args, **kwargs):
        sent_keys.extend(list(arg) for arg in args if isinstance(arg, dict))
        return partial(func, *args, **kwargs)

    monkeypatch.setattr(boosting, "GROUP_FITS", 1)
    monkeypatch.setattr(boosting, "partial", spy_partial)
    data = binning.BinnedRows(
        make_training_df(spark, INPUTS, LABELS), INPUTS.shape[1], seed=42
    )
    boosting.boost(
        data, [boosting.BoostingFit(BoostingSettings(2, 2), fold) for fold in range(2)]
    )
    assert sent_keys == [[0], [1]]


def test_completed_trees_are_not_serialized_with_later_tasks(spark):
    def get_task_size() -> int:
        return len(
            spark._jvm.org.apache.spark.util.Utils.serialize(cache._tasks._jrdd.rdd())
        )

    data = binning.BinnedRows(
        make_training_df(spark, INPUTS, LABELS), INPUTS.shape[1], seed=42
    )
    cache = boosting._TrainingCache(data, [boosting.BoostingFit(BoostingSettings())])
    trees = np.zeros((100, 127), boosting.LEAF_DTYPE)
    initial_size = get_task_size()
    cache.add_to_margins([trees], durable=False)
    assert get_task_size() - initial_size < trees.nbytes / 10
    cache.release()


def test_concurrent_fits_use_all_cores_without_shuffling_aggregates(spark, monkeypatch):
    shard_counts = set()

    def spy_sum_and_decide(partial_sums, n_keys, shards, decide):
        shard_counts.add((partial_sums.getNumPartitions(), shards))
        return binning.sum_and_decide(partial_sums, n_keys, shards, decide)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    monkeypatch.setattr(binning, "BLOCK_ROWS", N_ROWS // 12)
    data = binning.BinnedRows(
        make_training_df(spark, INPUTS, LABELS), INPUTS.shape[1], seed=42
    )
    baseline_fit, *fits = [
        boosting.BoostingFit(BoostingSettings(2, 2), i % 3) for i in range(91)
    ]
    boosting.boost(data, [baseline_fit])
    monkeypatch.setattr(boosting, "sum_and_decide", spy_sum_and_decide)
    boosting.boost(data, fits)
    assert shard_counts == {(12, 1)}
    assert (fits[-1].trees == baseline_fit.trees).all() and (
        fits[-1].outcomes == baseline_fit.outcomes
    ).all()
