"""Input normalisation, join and task-sizing helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kerbwatch.operators.joins import broadcast_if_small, fits_broadcast
from kerbwatch.operators.ordering import first_per_group
from kerbwatch.session import materialize

# Target rows per task and minimum task count for narrow DataFrames.
ROWS_PER_TASK = 100_000
MIN_TASKS = 4


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate by ``key_col``, keeping the row with the greatest ``order_col``.

    Only the keys are shuffled unless duplicates are found.
    """
    non_null_df = df.where(isnotnull(key_col))
    if (
        non_null_df.select(key_col)
        .groupBy(key_col)
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return non_null_df
    struct_df = non_null_df.select(key_col, struct("*").alias("row"))
    return first_per_group(struct_df, [key_col], [col("row")[order_col].desc()]).select(
        "row.*"
    )


def select_texts(docs: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Select the key as a long and ``text``, apply :func:`deduplicate_by_key`, and make null text empty."""
    texts_df = docs.select(col(key_col).cast("long"), col("text").cast("string"))
    return deduplicate_by_key(texts_df, key_col).withColumn(
        "text", coalesce("text", lit(""))
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_key`, then anti-join with the materialized ``excluded_df`` on ``doc_id``.

    The join shuffles no text if the measured size of the excluded ids is small enough to broadcast.
    """
    deduped_df = deduplicate_by_key(docs)
    ids = broadcast_if_small(excluded_df.select("doc_id"))
    return deduped_df.join(ids, deduped_df["doc_id"] == ids["doc_id"], "left_anti")


def split_join_candidates(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows to join with the materialized ``lookup_df`` and rows that can skip the shuffle.

    If the measured size of the lookup ids is too large to broadcast, all rows are join candidates.
    """
    ids = lookup_df.select("doc_id")
    if not fits_broadcast(ids):
        return df, df.where(lit(False))
    ids, join_condition = broadcast(ids), df["doc_id"] == ids["doc_id"]
    return df.join(ids, join_condition, "left_semi"), df.join(
        ids, join_condition, "left_anti"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC-32 of its id as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def compute_task_size(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Divide ``total_size`` by the shuffle partition count and clamp to ``[min_size, max_size]``."""
    return min(
        max_size,
        max(
            min_size, total_size // int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    )


def materialize_narrow(df: DataFrame, most_rows: int) -> DataFrame:
    """Materialize a DataFrame of a few small columns, coalesced according to its maximum row count."""
    return materialize(df.coalesce(max(MIN_TASKS, most_rows // ROWS_PER_TASK)))


def salt_for_key(key_col: str, n_salts_col: str) -> Column:
    """Hash ``key_col`` to an evenly distributed salt, taking the number of salts from ``n_salts_col``."""
    return pmod(xxhash64(key_col), col(n_salts_col)).cast("int")


def explode_salts(n_salts_col: str) -> Column:
    """Replicate a row once for each salt that :func:`salt_for_key` can assign."""
    return explode(sequence(lit(0), col(n_salts_col).cast("int") - 1))
