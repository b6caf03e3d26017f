"""Exact row numbers and running sums that never send a whole table or group to one task.

Rows are range-partitioned. Each partition is processed independently and then offset by the
totals of the preceding partitions. Range bounds come from a sample, so the partitions are
checkpointed before anything depends on them.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from kerbwatch.functions.numbers import array_literal
from kerbwatch.session import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``size`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the window group limit in each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= size)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Add a global zero-based row index sorted by ``order_by``, which must have no ties."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    offsets, rows_before = {}, 0
    for partition_id, row_count, first_row_id in sorted(
        partitioned_df.groupBy("_slice").agg(count("*"), F.min("_row")).collect()
    ):
        offsets[partition_id] = rows_before - first_row_id
        rows_before += row_count
    offset_array = array_literal(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ],
        "array<bigint>",
    )
    return partitioned_df.select(
        *df.columns, (col("_row") + offset_array[col("_slice")]).alias(index_column)
    )


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum ``X_so_far`` and a total ``X_total`` for each ``X`` in ``sum_columns``.

    Sums restart in each group. Group columns must not be null, and ``order_by`` must have no ties.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    offset_window = group_window.orderBy("_slice")
    subtotals = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    offsets = subtotals.select(
        *partition_keys,
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"_{name}")
            for name in sum_columns
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in sum_columns
        ),
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The join shares the window's shuffle. Without the hint, Spark may underestimate the size of
    # partitioned_df and broadcast it.
    return partitioned_df.join(offsets.hint("shuffle_hash"), partition_keys).select(
        *df.columns,
        *(
            (col(f"_{name}") + F.sum(name).over(running_window)).alias(f"{name}_so_far")
            for name in sum_columns
        ),
        *(f"{name}_total" for name in sum_columns),
    )
