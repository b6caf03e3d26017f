"""Per-column profiling statistics and the schema changes derived from them."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    expr,
    floor,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    rint,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from kerbwatch.functions.numbers import array_literal, percent, total
from kerbwatch.operators.cleaning import (
    get_float_columns,
    nullify_missing_codes,
    get_numeric_columns,
    quote_identifier,
)
from kerbwatch.operators.ordering import union_all, with_running_sums
from kerbwatch.session import materialize
from kerbwatch.settings import MISSING_CODE
from kerbwatch.sources.schemas import KEY

# Null percentages above which a column is reported as sparse or excluded from models, respectively.
SPARSE_PERCENT = 50
UNUSABLE_PERCENT = 60

PROBE_ROWS = 200
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# 2^14 HyperLogLog registers give distinct counts a standard error under 1%; rank error is within 1 / 1000.
SKETCH_BITS = 14
RANK_ACCURACY = 1000

# Values are bucketed by clamping to +/-RANGE_LIMIT and rounding to RANGE_DIGITS significant bits.
RANGE_DIGITS = 12
RANGE_LIMIT = 1e30


def _row_array(columns: Sequence[str], kind: str) -> str:
    cast_exprs = ", ".join(
        f"CAST({quote_identifier(name)} AS {kind})" for name in columns
    )
    return f"CAST(array({cast_exprs}) AS array<{kind}>)"


def melt(
    df: DataFrame, columns: Sequence[str], kind: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``place`` (index in ``columns``) and ``value`` (cast to ``kind``).

    An index is cheaper to group by than a name; :func:`column_name_at_index` restores the name.
    """
    return df.selectExpr(
        *id_columns, f"posexplode({_row_array(columns, kind)}) AS (place, value)"
    )


def column_name_at_index(columns: Sequence[str]) -> Column:
    """Return the column name for the ``place`` index of a melted row."""
    return get(array_literal(columns, "array<string>"), col("place"))


def _fill_missing_column_stats(
    stats: DataFrame, count: int, zero_fill_columns: Sequence[str]
) -> DataFrame:
    """Add rows for columns that had no values; ``stats`` has at most one row per column."""
    column_indices = stats.sparkSession.range(0, count, 1, 1).select(
        col("id").cast("int").alias("place")
    )
    return column_indices.join(broadcast(stats), "place", "left").fillna(
        0, list(zero_fill_columns)
    )


def _group_columns_by_type(df: DataFrame) -> dict[str, list[str]]:
    """Group columns by a common type they can be cast to without merging distinct values."""
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    numeric_columns = get_numeric_columns(df)
    groups = {
        "bigint": integer_columns,
        "double": [name for name in numeric_columns if name not in integer_columns],
        "string": [name for name in df.columns if name not in numeric_columns],
    }
    return {kind: names for kind, names in groups.items() if names}


def _null_count_aggregates() -> list[Column]:
    return [
        F.count("value").alias("non_null"),
        count_if(isnull("value")).alias("null_count"),
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the type, null count, exact distinct count and numeric summary of every column."""
    dtypes = dict(df.dtypes)

    def profile_type_group(kind: str, columns: list[str]) -> DataFrame:
        numeric_value = (lit(None) if kind == "string" else col("value")).cast("double")
        # Aggregate to value counts first, so everything else is computed once per distinct value.
        value_counts = melt(df, columns, kind).groupBy("place", "value").count()
        n = col("count")
        n_values = total(when(isnotnull("value"), n))
        means = value_counts.groupBy("place").agg(
            try_divide(F.sum(n * numeric_value), n_values).alias("mean")
        )
        deviation = numeric_value - col("mean")
        sum_of_squares = when(
            F.count("value") > 1, F.sum(n * deviation * deviation)
        ).otherwise(F.max(numeric_value - numeric_value))
        stats = (
            value_counts.join(broadcast(means), "place")
            .groupBy("place")
            .agg(
                n_values.alias("non_null"),
                (F.sum(n) - n_values).alias("null_count"),
                F.count("value").alias("n_unique"),
                F.max("mean").alias("mean"),
                sqrt(try_divide(sum_of_squares, n_values - 1)).alias("std"),
                F.min(numeric_value).alias("min_value"),
                F.max(numeric_value).alias("max_value"),
            )
        )
        row_count = col("non_null") + col("null_count")
        return _fill_missing_column_stats(
            stats, len(columns), ["non_null", "null_count", "n_unique"]
        ).select(
            column_name_at_index(columns).alias("column_name"),
            column_name_at_index([dtypes[name] for name in columns]).alias("data_type"),
            "non_null",
            "null_count",
            percent(col("null_count"), row_count, 2).alias("null_pct"),
            "n_unique",
            percent(col("n_unique"), row_count, 2).alias("unique_pct"),
            "mean",
            "std",
            "min_value",
            "max_value",
        )

    return union_all(
        profile_type_group(kind, columns)
        for kind, columns in _group_columns_by_type(df).items()
    )


def sketch_columns(df: DataFrame) -> DataFrame:
    """Return exact null counts and approximate distinct counts; only fixed-size sketches are shuffled."""

    def sketch_type_group(kind: str, columns: list[str]) -> DataFrame:
        value_hash = when(col("value").isNotNull(), xxhash64("value"))
        estimate = hll_sketch_estimate(hll_sketch_agg(value_hash, SKETCH_BITS))
        stats = (
            melt(df, columns, kind)
            .groupBy("place")
            .agg(
                *_null_count_aggregates(),
                least(estimate, F.count("value")).alias("approx_unique"),
            )
        )
        count_columns = ["non_null", "null_count", "approx_unique"]
        filled_stats = _fill_missing_column_stats(stats, len(columns), count_columns)
        return filled_stats.select(
            column_name_at_index(columns).alias("column_name"), *count_columns
        )

    return union_all(
        sketch_type_group(kind, columns)
        for kind, columns in _group_columns_by_type(df).items()
    )


def _value_bucket() -> Column:
    """Round ``value`` to ``RANGE_DIGITS`` significant bits using Veltkamp splitting, which is monotonic."""
    value = greatest(least("value", lit(RANGE_LIMIT)), lit(-RANGE_LIMIT))
    scaled = value * (2.0 ** (53 - RANGE_DIGITS) + 1)
    return (scaled - (scaled - value)).alias("range")


def _count_value_buckets(melted_df: DataFrame, wanted: Column) -> DataFrame:
    """Aggregate to one row per column and bucket; ``must_split`` flags buckets that need per-value counts."""
    buckets = (
        melted_df.dropna()
        .groupBy("place", _value_bucket())
        .agg(
            F.count("*").alias("n"),
            # Adding 0 normalises -0.0 to 0.0, as grouping by the value does.
            (greatest(F.min("value"), least(F.max("value"), avg("value"))) + 0.0).alias(
                "value"
            ),
            (var_pop("value") * F.count("*")).alias("scatter"),
            (F.min("value") < F.max("value")).alias("is_mixed"),
        )
    )
    column_window = Window.partitionBy("place")
    ranks = {
        "n_so_far": F.sum("n").over(column_window.orderBy("range")),
        "n_total": F.sum("n").over(column_window),
        "distinct_total": F.count("*").over(column_window),
    }
    return (
        buckets.withColumns(ranks)
        .withColumn("must_split", col("is_mixed") & wanted)
        .drop(*ranks, "is_mixed")
    )


def compute_value_ranks(df: DataFrame, values: Column, wanted: Column) -> DataFrame:
    """Count and rank the distinct non-null values at each index (``place``) of an array of doubles.

    ``n`` is the count of a ``value`` and ``n_so_far`` is its inclusive cumulative count. For each index,
    ``n_total`` is the number of values, ``distinct_total`` the number of output rows and ``sum_total`` the sum.

    To limit shuffling and sorting, only values whose ranks satisfy ``wanted`` are guaranteed their own row.
    The predicate must hold for a bucket if it holds for any value in it. Every other bucket is a single row,
    with its mean as ``value`` and its sum of squared deviations as ``scatter``.
    """
    buckets = materialize(
        _count_value_buckets(
            df.select(posexplode(values).alias("place", "value")), wanted
        )
    )
    buckets_to_split = buckets.where("must_split").select("place", "range")
    counts = buckets.where("NOT must_split").select("place", "value", "n", "scatter")
    if column_indices := sorted({row.place for row in buckets_to_split.collect()}):
        indexed_values = (
            struct(lit(index).alias("place"), values[index].alias("value"))
            for index in column_indices
        )
        melted_df = (
            df.select(inline(array(*indexed_values)))
            .dropna()
            .withColumn("range", _value_bucket())
        )
        value_groups = melted_df.join(
            broadcast(buckets_to_split), ["place", "range"], "left_semi"
        ).groupBy("place", "value")
        counts = materialize(
            counts.unionByName(
                value_groups.agg(F.count("*").alias("n"), lit(0.0).alias("scatter"))
            )
        )
    subtotals = counts.withColumns({"distinct": lit(1), "sum": col("n") * col("value")})
    return with_running_sums(subtotals, ["place"], ["value"], ["n", "distinct", "sum"])


def _is_quantile_bound(share: float) -> Column:
    """Return whether a row of :func:`compute_value_ranks` holds either value that brackets the quantile."""
    position = (col("n_total") - 1) * share
    return (col("n_so_far") > floor(position)) & (
        col("n_so_far") - col("n") <= ceil(position)
    )


def _exact_quantile(share: float) -> Column:
    """Return the linearly interpolated quantile as an aggregate over :func:`compute_value_ranks`."""
    position = (col("n_total") - 1) * share
    lower, upper = (
        F.min(when(col("n_so_far") > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation and exact quartiles of every numeric column."""
    columns = get_numeric_columns(df)
    n = F.max("n_total")
    mean = col("sum_total") / col("n_total")
    sum_of_squares = F.sum(
        col("n") * (col("value") - mean) * (col("value") - mean) + col("scatter")
    )
    is_quartile_bound = reduce(
        operator.or_, map(_is_quantile_bound, QUARTILES.values())
    )
    stats = (
        compute_value_ranks(df, expr(_row_array(columns, "double")), is_quartile_bound)
        .groupBy("place")
        .agg(
            n.alias("n_values"),
            F.max(mean).alias("mean"),
            sqrt(
                try_divide(when(F.count("*") > 1, sum_of_squares).otherwise(0), n - 1)
            ).alias("std"),
            *(
                _exact_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
        )
    )
    return _fill_missing_column_stats(stats, len(columns), ["n_values"]).select(
        column_name_at_index(columns).alias("feature"),
        "n_values",
        "mean",
        "std",
        *QUARTILES,
    )


def sketch_quartiles(df: DataFrame) -> DataFrame:
    """Return the count, exact min and max, and approximate quartiles of every numeric column in one scan."""
    columns = get_numeric_columns(df)
    stats = (
        melt(df, columns, "double")
        .groupBy("place")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            percentile_approx("value", list(QUARTILES.values()), RANK_ACCURACY).alias(
                "quartiles"
            ),
            F.max("value").alias("max_value"),
        )
    )
    return _fill_missing_column_stats(stats, len(columns), ["n_values"]).select(
        column_name_at_index(columns).alias("feature"),
        "n_values",
        "min_value",
        *(get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)),
        "max_value",
    )


def find_constant_columns(df: DataFrame) -> list[str]:
    """Return the names of constant columns, treating null as a distinct value.

    A small sample rules out most columns, so the full scan reads only the remaining candidates.
    """
    sample = df.limit(PROBE_ROWS).toArrow()
    candidates = [
        name for name in df.columns if _looks_constant(sample[name].to_pylist())
    ]
    if not candidates:
        return []
    constant_checks = [
        f"min({c}) <=> max({c}) AND count({c}) IN (0, count(*))"
        for c in map(quote_identifier, candidates)
    ]
    return list(compress(candidates, df.selectExpr(*constant_checks).first()))


def _looks_constant(values: list) -> bool:
    return len({value for value in values if value == value}) <= 1


def audit_columns(df: DataFrame, missing_code: int = MISSING_CODE) -> DataFrame:
    """Report whether each column is sparse, is constant, or holds integers stored as doubles.

    Occurrences of ``missing_code`` are counted and then, like NaN, treated as null.
    """
    numeric_columns = get_numeric_columns(df)
    value = col("value")
    # For non-numeric columns, it only matters whether the value is null.
    numeric_df = df.withColumns(
        {
            name: when(isnotnull(quote_identifier(name)), math.inf)
            for name in df.columns
            if name not in numeric_columns
        }
    )
    missing_code_count = count_if(value == missing_code)
    counts = (
        melt(numeric_df, df.columns, "double")
        .groupBy("place")
        .agg(
            F.count("*").alias("n_rows"),
            missing_code_count.alias("missing_codes"),
            (missing_code_count + count_if(isnull(value) | isnan(value))).alias(
                "null_count"
            ),
            count_if(~isnan(value) & (value - rint(value) != 0)).alias("fractions"),
        )
    )
    name = column_name_at_index(df.columns)
    row_count = col("n_rows")
    null_count = col("null_count")
    return _fill_missing_column_stats(counts, len(df.columns), counts.columns).select(
        name.alias("column_name"),
        "missing_codes",
        "null_count",
        (null_count * 100 > row_count * SPARSE_PERCENT).alias("is_sparse"),
        (null_count * 100 > row_count * UNUSABLE_PERCENT).alias("too_sparse_to_model"),
        name.isin(find_constant_columns(nullify_missing_codes(df, missing_code))).alias(
            "is_constant"
        ),
        when(name.isin(get_float_columns(df)), col("fractions") == 0).alias("is_whole"),
    )


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop constant columns, always keeping the key column."""
    return df.drop(*find_constant_columns(df.drop(KEY)))


def cast_whole_numbers(df: DataFrame) -> DataFrame:
    """Cast floating-point columns to nullable ``bigint`` if all their values are integers within range."""
    float_columns = {
        name: col(quote_identifier(name)) for name in get_float_columns(df)
    }
    if not float_columns:
        return df
    invalid_count_exprs = (
        count_if((v != rint(v)) | (F.abs(v) >= 2.0**63)) for v in float_columns.values()
    )
    invalid_counts = zip(float_columns, df.agg(*invalid_count_exprs).first())
    return df.withColumns(
        {
            name: float_columns[name].cast("bigint")
            for name, count in invalid_counts
            if not count
        }
    )


def union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding a leading ``table_name`` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )
