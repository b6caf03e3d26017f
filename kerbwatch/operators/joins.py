"""Join helpers that broadcast based on measured size and handle key skew with salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from kerbwatch.session import materialize

BROADCAST_BYTES = 32 * 2**20

# The most frequent keys are each salted across SALTS tasks. Every other key then holds at most
# 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2000
SALTS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of scalar columns and return whether it is small enough to broadcast."""
    string_sizes = [
        f"ifnull(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([str(8 * (len(df.columns) + 1)), *string_sizes])
    return (df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= BROADCAST_BYTES


def shuffled(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasts: Spark underestimates checkpointed and exploded table sizes."""
    return df.hint("merge")


def hint_bucketed_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so that the other, bucketed side is neither shuffled nor sorted."""
    return df.hint("shuffle_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame is small, otherwise a sort-merge join."""
    return broadcast(df) if fits_broadcast(df) else shuffled(df)


def left_join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a materialized ``lookup_df`` with one row per key, handling key skew in ``df``."""
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, "left")

    has_key = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    frequent_keys = df.where(has_key).groupBy(*keys).count().where(col("count") > SALTS)
    hot_keys = frequent_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS)
    salt_counts = broadcast(
        materialize(hot_keys.select(*keys, lit(SALTS).alias("_salts")))
    )
    n_salts = coalesce("_salts", lit(1))
    # Rows with a null join key never match, so they can also be spread across tasks.
    partition_id = spark_partition_id()
    salted_df = df.join(salt_counts, keys, "left").withColumn(
        "_salt", when(has_key, partition_id % n_salts).otherwise(partition_id)
    )
    replicated_df = lookup_df.join(salt_counts, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(shuffled(replicated_df), [*keys, "_salt"], "left").drop(
        "_salt", "_salts"
    )


def left_join_bucketed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df``, with one row per key, to ``df``, which is bucketed by the first join key."""
    key_aliases = {key: f"_{key}" for key in keys}
    (left_key, right_key), *other_key_pairs = (
        (col(key), col(alias)) for key, alias in key_aliases.items()
    )
    # Equality conditions on the remaining keys would make Spark shuffle both sides by all join keys.
    conditions = [
        left_key == right_key,
        *(left.between(right, right) for left, right in other_key_pairs),
    ]
    return df.join(
        hint_bucketed_join(lookup_df.withColumnsRenamed(key_aliases)),
        conditions,
        "left",
    ).drop(*key_aliases.values())
