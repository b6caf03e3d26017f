"""Tests for the size, class balance and reproducibility of samples, splits and folds."""

import math
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import desc

from kerbwatch.operators import sampling
from kerbwatch.queries import learning, reports
from tests.support import (
    assert_same_rows,
    column,
    data_folder,
    collect_by_key,
    read_rows,
    run_sql,
)


def make_df_with_class_sizes(spark, sizes):
    rows = [
        (f"{label}-{n}", label) for label, size in enumerate(sizes) for n in range(size)
    ]
    return spark.createDataFrame(rows, "collision_index string, label int")


@pytest.mark.parametrize(
    "sizes", [(1, 0, 0), (1, 1, 1), (2, 2, 2), (10, 115, 375), (0, 7, 994)]
)
def test_split_and_folds_have_exact_sizes(spark, sizes):
    assignments = sampling.add_folds(
        sampling.add_split(make_df_with_class_sizes(spark, sizes))
    ).collect()
    n_test = math.ceil(sum(sizes) / 5)
    test_counts = Counter(row.label for row in assignments if row.split_name == "test")
    assert (len(assignments), test_counts.total()) == (sum(sizes), n_test)
    for label, size in enumerate(sizes):
        assert abs(test_counts[label] - n_test * size / sum(sizes)) < 1
    for labels in ([0], [1], [2], [0, 1, 2]):
        fold_sizes = [
            sum(row.fold == fold and row.label in labels for row in assignments)
            for fold in range(5)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_split_size_is_not_rounded_up_by_floating_point_error(spark):
    split_df = sampling.add_split(
        make_df_with_class_sizes(spark, (20, 30, 50)), test_share=0.07
    )
    assert split_df.where("split_name = 'test'").count() == 7


def test_sampling_depends_on_seed_but_not_row_order(spark):
    df = make_df_with_class_sizes(spark, (20, 200, 2000))
    reordered_df = df.repartition(5).sortWithinPartitions(desc("collision_index"))
    for sampler in (
        sampling.add_split,
        sampling.add_folds,
        partial(sampling.sample_rows, size=9),
    ):
        assert_same_rows(sampler(df), sampler(reordered_df))
        assert set(sampler(df).collect()) != set(sampler(df, seed=1).collect())


def test_small_sample_is_prefix_of_larger_sample(spark):
    df = make_df_with_class_sizes(spark, (0, 0, 3000))
    for seed in range(4):
        larger_sample = column(sampling.sample_rows(df, 500, seed), "collision_index")
        assert (
            column(sampling.sample_rows(df, 1, seed), "collision_index")
            == larger_sample[:1]
        )
    assert sampling.sample_rows(df, 5000).count() == 3000


def test_split_is_independent_of_key_order_and_folds(spark):
    folder = data_folder("sf0.01")
    split = collect_by_key(learning.stratified_split(spark, folder), "collision_index")
    folds = collect_by_key(learning.stratified_folds(spark, folder), "collision_index")
    labelled_rows = [
        row for row in read_rows(folder, "collisions") if row["collision_severity"]
    ]
    assert {key: row["label"] + 1 for key, row in split.items()} == {
        row["collision_index"]: row["collision_severity"] for row in labelled_rows
    }
    first_half = sorted(split)[: len(split) // 2]
    first_fold = [key for key, row in folds.items() if row["fold"] == 0]
    for keys in (first_half, first_fold):
        n_test = sum(split[key]["split_name"] == "test" for key in keys)
        assert n_test / len(keys) == pytest.approx(0.2, abs=0.03)


def test_map_sample_matches_population_distribution(spark):
    folder = data_folder("sf0.1")
    sample = collect_by_key(reports.map_sample(spark, folder), "collision_index")
    columns = ("collision_severity", "collision_year", "police_force")
    population = run_sql(
        f"SELECT collision_index, {', '.join(columns)} FROM collisions", folder
    )
    assert len(sample) == 5000
    for name in columns:
        sample_counts = Counter(
            row[name] for row in population if row["collision_index"] in sample
        )
        for value, count in Counter(row[name] for row in population).items():
            assert sample_counts[value] / 5000 == pytest.approx(
                count / len(population), abs=0.03
            )
