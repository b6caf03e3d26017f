"""Select model inputs from the feature matrix and encode them as numeric values."""

from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, ifnull, lit

from kerbwatch.functions.numbers import translate
from kerbwatch.operators.cleaning import (
    LABEL_SUFFIX,
    nullify_infinities,
    get_numeric_columns,
    quote_identifier,
)
from kerbwatch.operators.joins import left_join_skewed
from kerbwatch.operators.ordering import with_running_sums
from kerbwatch.operators.profiling import (
    UNUSABLE_PERCENT,
    describe_numeric_columns,
    melt,
    column_name_at_index,
)
from kerbwatch.session import run_in_parallel
from kerbwatch.sources import files
from kerbwatch.sources.schemas import COLLISIONS, KEY
from kerbwatch.staging import stage

INPUTS_COLUMN = "inputs"

# Record identifiers and audit columns.
IDENTIFIER_COLUMNS = (
    KEY,
    "collision_ref_no",
    "date",
    "time",
    "datetime",
    "lsoa_of_accident_location",
    "local_authority_ons_district",
    "local_authority_highway",
    "local_authority_highway_current",
    "merge_action",
    "amended_at",
    "update_id",
    "split_name",
)

# The target, other severity measures, and counts and rates that would leak the target.
OUTCOME_COLUMNS = (
    "label",
    "collision_severity",
    "collision_injury_based",
    "collision_adjusted_severity",
    "collision_adjusted_severity_serious",
    "collision_adjusted_severity_slight",
    "enhanced_severity_collision",
    "casualty_severity",
    "enhanced_casualty_severity",
    "fatal_casualty_count",
    "serious_casualty_count",
    "cluster_fatality_rate",
    "cluster_serious_rate",
)

# Categories are inlined in the query plan up to this cardinality; above it, a lookup join is used.
MAX_INLINE_CATEGORIES = 250

CODE_SCHEMA = "feature string, category string, code bigint"


@dataclass(frozen=True)
class InputSpec:
    """A model's ordered ``features`` and the fitted state needed to encode them.

    Numeric features have ``medians`` and string features have sorted ``categories``. High-cardinality
    string features instead have their cardinality in ``wide`` and their indices in the lookup table ``codes``.
    """

    features: list[str]
    medians: dict[str, float]
    categories: dict[str, list[str]]
    wide: dict[str, int] = field(default_factory=dict)
    codes: DataFrame | None = None

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the features as ``inputs``, an array of non-null doubles; features absent from ``df`` default to 0.

        Missing and infinite numeric values are imputed with the median. Strings are encoded as their index
        in the sorted categories; null and unseen values get the index after the last category.
        """
        joined_df, feature_exprs = self._encoded(df)
        return joined_df.select(
            *map(quote_identifier, df.columns),
            array(*feature_exprs).alias(INPUTS_COLUMN),
        )

    def encode(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` plus one column per feature, encoded as in :meth:`assemble`."""
        joined_df, feature_exprs = self._encoded(df)
        return joined_df.select(
            *passthrough_cols,
            *(expr.alias(name) for expr, name in zip(feature_exprs, self.features)),
        )

    def imputed_count(self, df: DataFrame) -> Column:
        """Count the median-imputed features in each row."""
        missing_flags = (
            f"if({_is_finite(name)}, 0, 1)"
            for name in df.columns
            if name in self.medians
        )
        return F.expr(" + ".join(["0", *missing_flags]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the spec as JSON and the ``codes`` lookup table, if any, as Parquet."""
        files.write_json(spark, f"{folder}/inputs.json", vars(self) | {"codes": None})
        if self.wide:
            self.codes.write.parquet(f"{folder}/codes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a spec written by :meth:`save`."""
        fields = files.read_json(spark, f"{folder}/inputs.json")
        if fields["wide"]:
            fields["codes"] = spark.read.schema(CODE_SCHEMA).parquet(
                files.escape_glob(f"{folder}/codes")
            )
        return cls(**fields)

    def _encoded(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        available_cols = set(df.columns)
        feature_exprs = []
        for i, name in enumerate(self.features):
            if name not in available_cols:
                feature_exprs.append(lit(0.0))
            elif name in self.medians:
                feature_exprs.append(
                    F.expr(
                        f"if({_is_finite(name)}, double({quote_identifier(name)}), {self.medians[name]!r}D)"
                    )
                )
            elif name in self.categories:
                code_map = {
                    category: index
                    for index, category in enumerate(self.categories[name])
                }
                feature_exprs.append(
                    ifnull(
                        translate(col(quote_identifier(name)), code_map),
                        lit(len(code_map)),
                    ).cast("double")
                )
            else:
                join_key = f"_category_{i}"
                code_col = f"_code_{i}"
                lookup_df = (
                    self.codes.where(col("feature") == name)
                    .select("category", "code")
                    .toDF(join_key, code_col)
                )
                df = left_join_skewed(
                    df.withColumn(join_key, col(quote_identifier(name))),
                    lookup_df,
                    [join_key],
                )
                feature_exprs.append(
                    ifnull(col(code_col), lit(self.wide[name])).cast("double")
                )
        return df, feature_exprs


def _is_finite(name: str) -> str:
    return f"abs(double({quote_identifier(name)})) < double('inf')"


def _index_categories(df: DataFrame, columns: list[str]) -> DataFrame:
    """Assign a ``code`` to each ``category`` of each ``feature``, with the feature's non-null and distinct counts."""
    counts_df = (
        melt(df, columns, "string")
        .dropna()
        .groupBy("place", "value")
        .agg(count("*").alias("n"))
    )
    ranked_df = with_running_sums(
        counts_df.withColumn("distinct", lit(1)),
        ["place"],
        ["value"],
        ["n", "distinct"],
    )
    return ranked_df.withColumn("feature", column_name_at_index(columns)).selectExpr(
        "feature",
        "distinct_so_far - 1 AS code",
        "value AS category",
        "n_total",
        "distinct_total",
    )


def select_candidate_inputs(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Drop text label columns, and any identifier or outcome columns not in ``passthrough_cols``."""
    excluded_cols = {*IDENTIFIER_COLUMNS, *OUTCOME_COLUMNS}.difference(passthrough_cols)
    return df.drop(
        *(c for c in df.columns if c in excluded_cols or c.endswith(LABEL_SUFFIX))
    )


def fit_inputs(df: DataFrame) -> InputSpec:
    """Select features from the labelled feature matrix and learn their medians and categories.

    Excludes identifiers, outcomes, text labels, columns that are over 60% null, and constant
    source columns.
    """
    candidates_df = select_candidate_inputs(df)
    string_cols = [name for name, dtype in candidates_df.dtypes if dtype == "string"]
    numeric_df = nullify_infinities(
        candidates_df.select(*map(quote_identifier, get_numeric_columns(candidates_df)))
    )
    n_rows, numeric_stats, indexed_df = run_in_parallel(
        df.sparkSession,
        [
            df.count,
            lambda: describe_numeric_columns(numeric_df).collect(),
            lambda: _index_categories(candidates_df, string_cols),
        ],
    )

    def has_enough_values(n_values: int) -> bool:
        return n_values > 0 and (n_rows - n_values) * 100 <= n_rows * UNUSABLE_PERCENT

    medians = {
        stats.feature: stats.median
        for stats in numeric_stats
        if has_enough_values(stats.n_values)
        and (
            stats.std
            or stats.n_values < n_rows
            or stats.feature not in COLLISIONS.names
        )
    }
    categories, high_cardinality = {}, {}
    for row in sorted(indexed_df.where(col("code") < MAX_INLINE_CATEGORIES).collect()):
        if (
            has_enough_values(row.n_total)
            and row.distinct_total > MAX_INLINE_CATEGORIES
        ):
            high_cardinality[row.feature] = row.distinct_total
        elif has_enough_values(row.n_total):
            categories.setdefault(row.feature, []).append(row.category)
    codes_df = indexed_df.where(col("feature").isin(list(high_cardinality))).select(
        "feature", "category", "code"
    )
    features = [
        name
        for name in candidates_df.columns
        if name in medians | categories | high_cardinality
    ]
    return InputSpec(
        features,
        medians,
        categories,
        high_cardinality,
        stage(codes_df) if high_cardinality else None,
    )
