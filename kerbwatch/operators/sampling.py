"""Seeded samples, splits and folds of exact size.

Rows are ordered by a hash of their key, so the result depends on the keys and the seed but not
on row order, partitioning or task retries.
"""

import math
from bisect import bisect_right
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    row_number,
    shiftright,
    try_subtract,
    when,
    xxhash64,
)

from kerbwatch.functions.numbers import flag, array_literal
from kerbwatch.functions.severity import SEVERITY_CODES, class_name
from kerbwatch.settings import SEED
from kerbwatch.sources.schemas import KEY

MAP_SAMPLE_SIZE = 5000

# Rows are counted in 2^12 hash ranges, and only the ranges containing a split boundary are sorted.
RANGE_BITS = 12


def random_sort_key(seed: int, salt: str, key: str = KEY) -> Column:
    """Return a seeded 64-bit hash of the key; different salts give independent orderings."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def severity_label() -> Column:
    """Return the target label (0-2), or null if the severity code is missing or invalid."""
    severity = col("collision_severity")
    return when(severity.isin(*SEVERITY_CODES), severity - 1).cast("int")


def get_labelled_collisions(collisions: DataFrame) -> DataFrame:
    """Filter to collisions with a valid severity and add the ``label`` column."""
    return collisions.where(col("collision_severity").isin(*SEVERITY_CODES)).withColumn(
        "label", severity_label()
    )


def sample_rows(
    df: DataFrame, size: int, seed: int = SEED, key: str = KEY
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    sort_key = random_sort_key(seed, "sample", key)
    n_rows = df.count()
    if n_rows > 100 * size:
        # Without this pre-filter, every task would send its own top `size` rows to a single task.
        candidates = df.where(sort_key < 2**64 * 2 * size // n_rows - 2**63)
        df = candidates if candidates.count() >= size else df
    return df.orderBy(sort_key, key).limit(size)


def sample_map_points(
    collisions: DataFrame, size: int = MAP_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample collision coordinates and severity labels to plot on a map."""
    severity_name = class_name(try_subtract("collision_severity", lit(1))).alias(
        "severity_label"
    )
    return sample_rows(
        collisions.select(KEY, "latitude", "longitude", severity_name), size, seed
    )


def _stratified_split_index(
    rows: DataFrame,
    sort_key: Column,
    get_split_sizes: Callable[[int, int, int], list[int]],
) -> Column:
    """Return each row's zero-based split index, splitting each class in ``sort_key`` order.

    ``get_split_sizes(start, stop, n_rows)`` returns all but the last split size for the class that
    would occupy positions ``[start, stop)`` if rows were sorted by label. Only the boundary rows
    are looked up, so the full table is neither sorted nor shuffled.
    """
    hashed = rows.select(
        "label",
        shiftright(sort_key, 64 - RANGE_BITS).alias("range"),
        sort_key.alias("draw"),
        KEY,
    )
    counts = sorted(hashed.groupBy("label", "range").count().collect())
    n_rows = sum(count for _, _, count in counts)
    start = 0
    boundaries = []
    for label, class_counts in groupby(counts, key=itemgetter(0)):
        _, ranges, range_sizes = zip(*class_counts)
        *range_starts, size = accumulate(range_sizes, initial=0)
        for position in accumulate(get_split_sizes(start, start + size, n_rows)):
            if position < size:
                range_index = bisect_right(range_starts, position) - 1
                boundaries.append(
                    (label, ranges[range_index], position - range_starts[range_index])
                )
        start += size
    if not boundaries:
        return lit(0)

    offset = (
        row_number().over(Window.partitionBy("label", "range").orderBy("draw", KEY)) - 1
    )
    candidates = hashed.where(
        col("range").isin([boundary[1] for boundary in boundaries])
    )
    indexed = candidates.withColumn("place", array("label", "range", offset))
    boundary_df = indexed.where(
        array_contains(array_literal(boundaries, "array<array<bigint>>"), col("place"))
    )
    boundary_rows = {tuple(row.place): row for row in boundary_df.collect()}

    def is_at_or_after(boundary_row: Row) -> Column:
        not_before = (sort_key > boundary_row.draw) | (
            (sort_key == boundary_row.draw) & (col(KEY) >= boundary_row[KEY])
        )
        return flag((col("label") == boundary_row.label) & not_before)

    return sum(is_at_or_after(boundary_rows[boundary]) for boundary in boundaries)


def add_split(rows: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``split_name`` ('train' or 'test') to rows from :func:`get_labelled_collisions`.

    The test set is ``test_share`` of the rows, rounded up, and stratified by class to within one row.
    """
    if not 0 < test_share < 1:
        raise ValueError("The test share must lie between 0 and 1.")

    def get_split_sizes(start: int, stop: int, n_rows: int) -> list[int]:
        n_test = math.ceil(Fraction(str(test_share)) * n_rows)
        test_start, test_stop = (
            (n_test * position + n_rows // 2) // n_rows for position in (start, stop)
        )
        return [test_stop - test_start]

    split_index = _stratified_split_index(
        rows, random_sort_key(seed, "split"), get_split_sizes
    )
    return rows.withColumn(
        "split_name", when(split_index == 0, "test").otherwise("train")
    )


def add_folds(rows: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add a stratified ``fold`` to labelled rows; fold sizes differ by at most 1, overall and per class."""
    if folds < 2:
        raise ValueError("There must be at least two folds.")

    def get_round_robin_sizes(start: int, stop: int, _: int) -> list[int]:
        return [
            len(range(fold, stop, folds)) - len(range(fold, start, folds))
            for fold in range(folds - 1)
        ]

    return rows.withColumn(
        "fold",
        _stratified_split_index(
            rows, random_sort_key(seed, "folds"), get_round_robin_sizes
        ),
    )


def class_weights(rows: DataFrame) -> DataFrame:
    """Return balanced class weights: every class has the same total weight and the mean row weight is 1."""
    all_classes = Window.partitionBy()
    class_count = col("count")
    return (
        rows.groupBy("label")
        .count()
        .select(
            "label",
            class_name(col("label")).alias("class_name"),
            class_count.alias("class_count"),
            (
                F.sum(class_count).over(all_classes)
                / (F.count("*").over(all_classes) * class_count)
            ).alias("class_weight"),
        )
    )
