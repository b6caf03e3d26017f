"""Two-sample Kolmogorov-Smirnov tests between baseline and current values of numeric columns.

Values are aggregated into counts before sorting, so duplicates collapse to one row. Empirical
CDFs are running sums over range partitions, which avoids sending a whole column to one task.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    sort_array,
    when,
)

from kerbwatch.functions.numbers import (
    array_literal,
    percent,
    ratio,
    round_half_even,
    total,
)
from kerbwatch.functions.statistics import kolmogorov_p_value
from kerbwatch.operators.cleaning import get_numeric_columns
from kerbwatch.operators.joins import shuffled
from kerbwatch.operators.ordering import union_all, with_running_sums
from kerbwatch.operators.profiling import melt, column_name_at_index
from kerbwatch.session import materialize

# Minimum size of each sample for a test, and the p-value below which a column has drifted.
MIN_SAMPLE_SIZE = 10
SIGNIFICANCE = 0.05
# Flag overall drift when more than this percentage of features have drifted.
OVERALL_DRIFT_PERCENT = 30

# A baseline sketch of 500 quantiles with rank error 1 / 2000 keeps the CDF error below 0.005.
SKETCH_POINTS = 500
SKETCH_ACCURACY = 2000


def get_shared_numeric_columns(
    baseline_df: DataFrame, current_df: DataFrame
) -> list[str]:
    """Return the names of the numeric columns present in both DataFrames."""
    return [
        name
        for name in get_numeric_columns(current_df)
        if name in get_numeric_columns(baseline_df)
    ]


def _has_enough_samples() -> Column:
    return (col("n_reference") >= MIN_SAMPLE_SIZE) & (
        col("n_current") >= MIN_SAMPLE_SIZE
    )


def _cumulative_share(count_col: str) -> Column:
    return ratio(col(f"{count_col}_so_far"), col(f"{count_col}_total"))


def _previous_cumulative_share(count_col: str) -> Column:
    return ratio(col(f"{count_col}_so_far") - col(count_col), col(f"{count_col}_total"))


def _compute_ks_results(
    cumulative_df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    significance: float,
) -> DataFrame:
    """Compute KS test results from cumulative ``baseline`` and ``current`` counts."""
    cdf_diff = greatest(
        F.abs(_cumulative_share("baseline") - _cumulative_share("current")),
        F.abs(
            _previous_cumulative_share("baseline")
            - _previous_cumulative_share("current")
        ),
    )
    stats_df = cumulative_df.groupBy(*group_cols, "place").agg(
        F.max("baseline_total").alias("n_reference"),
        F.max("current_total").alias("n_current"),
        F.max(cdf_diff).alias("gap"),
    )
    statistic = when(_has_enough_samples(), col("gap"))
    p_value = kolmogorov_p_value(statistic, col("n_reference"), col("n_current"))
    return stats_df.withColumn("p", p_value).select(
        *group_cols,
        column_name_at_index(columns).alias("feature"),
        "n_reference",
        "n_current",
        round_half_even(statistic, 4).alias("ks_statistic"),
        round_half_even(col("p"), 6).alias("p_value"),
        (col("p") < significance).alias("drifted"),
    )


def run_drift_tests(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test each column using the exact KS statistic; any groups use their own baseline rows."""
    melted_df = union_all(
        melt(df, columns, "double", group_cols).withColumn(
            "is_current", lit(is_current)
        )
        for df, is_current in ((baseline_df, False), (current_df, True))
    )
    if not group_cols:
        column_indices_df = melted_df.sparkSession.range(
            0, len(columns), 1, 1
        ).selectExpr("int(id) place")
        melted_df = melted_df.unionByName(column_indices_df, allowMissingColumns=True)
    # Nulls aggregate to one zero-count row, so columns with no values still appear in the output.
    counts_df = melted_df.groupBy(*group_cols, "place", "value").agg(
        count(when(~col("is_current"), col("value"))).alias("baseline"),
        count(when(col("is_current"), col("value"))).alias("current"),
    )
    cumulative_df = with_running_sums(
        counts_df, [*group_cols, "place"], ["value"], ["baseline", "current"]
    )
    return _compute_ks_results(cumulative_df, columns, group_cols, significance)


def run_drift_tests_by_group(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test each group of current rows against a shared baseline without replicating the baseline.

    The statistic is exact: the maximum CDF difference occurs at or just before one of the group's
    values, so the baseline CDF is only needed at those values.
    """
    value_keys = ["place", "value"]
    current_counts_df = materialize(
        melt(current_df, columns, "double", group_cols)
        .groupBy(*group_cols, *value_keys)
        .agg(count("value").alias("current"))
    )
    baseline_values_df = (
        melt(baseline_df, columns, "double").dropna().withColumn("n", lit(1))
    )
    grouped = baseline_values_df.unionByName(
        current_counts_df.select(*value_keys), allowMissingColumns=True
    ).groupBy(*value_keys)
    baseline_cumulative_df = with_running_sums(
        grouped.agg(total("n").alias("baseline")), ["place"], ["value"], ["baseline"]
    )
    current_cumulative_df = with_running_sums(
        current_counts_df, [*group_cols, "place"], ["value"], ["current"]
    )
    join_condition = expr("own.place = base.place AND own.value <=> base.value")
    joined_df = current_cumulative_df.alias("own").join(
        shuffled(baseline_cumulative_df).alias("base"), join_condition
    )
    return _compute_ks_results(
        joined_df.drop(col("base.place")), columns, group_cols, significance
    )


def summarise_drift(results_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Summarise drift across all features, including untested ones in the denominator."""
    n_drifted = count_if("drifted")
    n_features = count("*")
    drifted_features = collect_list(when(col("drifted"), col("feature")))
    return results_df.groupBy(*group_cols).agg(
        count("drifted").cast("int").alias("tested_count"),
        n_drifted.cast("int").alias("drifted_count"),
        sort_array(drifted_features).alias("drifted_features"),
        percent(n_drifted, n_features, 1).alias("drift_percentage"),
        (n_drifted * 100 > n_features * OVERALL_DRIFT_PERCENT).alias("overall_drift"),
    )


def _build_sketch_buckets(points: Sequence[float]) -> tuple[list[float], list[float]]:
    """Return splits that isolate each sketch value, and the baseline fraction below each split."""
    upper_bounds = (math.nextafter(point, math.inf) for point in points)
    splits = sorted({-math.inf, 0.0, math.inf, *points, *upper_bounds})
    cdf = [bisect_left(points, split) / SKETCH_POINTS for split in splits[:-1]]
    return splits, [*cdf, 1.0]


def estimate_drift_by_group(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Estimate each group's KS statistic to within 0.005, with one scan per table and no full sort.

    The baseline is reduced to a quantile sketch per column, and current values are counted in
    buckets bounded by those quantiles.
    """
    probabilities = [(n + 0.5) / SKETCH_POINTS for n in range(SKETCH_POINTS)]
    quantiles = expr(
        f"percentile_approx(value, array{tuple(probabilities)}, {SKETCH_ACCURACY})"
    )
    summary_df = (
        melt(baseline_df, columns, "double")
        .groupBy("place")
        .agg(count("value"), quantiles)
    )
    summaries = {
        index: (size, points or []) for index, size, points in summary_df.collect()
    }
    sizes, sketches = zip(
        *(summaries.get(index, (0, [])) for index in range(len(columns)))
    )
    splits, baseline_cdfs = zip(*map(_build_sketch_buckets, sketches))

    bucket_cols = [f"{name}_bucket" for name in columns]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(columns), outputCols=bucket_cols
    )
    grouped = melt(
        bucketizer.transform(current_df), bucket_cols, "int", group_cols
    ).groupBy(*group_cols, "place", "value")
    cdf_lookup = array_literal(baseline_cdfs, "array<array<double>>")
    baseline_cdf = get(cdf_lookup, col("place"))
    window = Window.partitionBy(*group_cols, "place")
    running_count = F.sum("n").over(window.orderBy("value"))
    size = F.sum("n").over(window)
    cdf_diff = greatest(
        F.abs(get(baseline_cdf, col("value")) - ratio(running_count - col("n"), size)),
        F.abs(get(baseline_cdf, col("value") + 1) - ratio(running_count, size)),
    )
    diffs_df = grouped.agg(count("value").alias("n")).withColumn("gap", cdf_diff)
    stats_df = diffs_df.groupBy(*group_cols, "place").agg(
        F.sum("n").alias("n_current"), F.max("gap").alias("gap")
    )
    n_reference = array_literal(sizes, "array<bigint>")[col("place")]
    return stats_df.withColumn("n_reference", n_reference).select(
        *group_cols,
        column_name_at_index(columns).alias("feature"),
        "n_reference",
        "n_current",
        when(_has_enough_samples(), col("gap")).alias("ks_estimate"),
    )
