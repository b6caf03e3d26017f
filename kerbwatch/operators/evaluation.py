"""Classification metrics from ``model_name``, ``actual``, ``prediction`` and probability columns.

All metrics except ROC AUC are derived from :func:`count_outcomes`, a few rows per model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from kerbwatch.functions.severity import (
    CLASS_KEYS,
    N_CLASSES,
    PROBABILITY_COLUMNS,
    class_name,
)
from kerbwatch.operators.ordering import with_running_sums

MODEL = "model_name"
SCORES = ("precision_score", "recall_score", "f1_score")


def count_outcomes(predictions_df: DataFrame) -> DataFrame:
    """Count labelled rows by model, actual class and predicted class."""
    return (
        predictions_df.where(isnotnull("actual"))
        .groupBy(MODEL, "actual", "prediction")
        .count()
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _compute_class_scores(outcomes_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each actual or predicted class, treating 0/0 as 0."""
    label = explode(array_distinct(array("actual", "prediction"))).alias("label")
    support = _count_where(col("actual") == col("label"))
    n_predicted = _count_where(col("prediction") == col("label"))
    true_positives = _count_where(col("prediction") == col("actual"))
    return (
        outcomes_df.select("*", label)
        .groupBy(MODEL, "label")
        .agg(
            (true_positives / greatest(n_predicted, lit(1))).alias("precision_score"),
            (true_positives / greatest(support, lit(1))).alias("recall_score"),
            (2 * true_positives / greatest(n_predicted + support, lit(1))).alias(
                "f1_score"
            ),
            support.alias("support"),
            true_positives.alias("correct"),
        )
    )


def _weighted_mean(score: str) -> Column:
    return F.sum(col(score) * col("support")) / F.sum("support")


def compute_overall_metrics(outcomes_df: DataFrame) -> DataFrame:
    """Compute accuracy and class-averaged F1, precision and recall for each model."""
    accuracy = F.sum("correct") / F.sum("support")
    return (
        _compute_class_scores(outcomes_df)
        .groupBy(MODEL)
        .agg(
            F.sum("support").alias("n_labelled"),
            accuracy.alias("accuracy"),
            _weighted_mean("f1_score").alias("f1_weighted"),
            avg("f1_score").alias("f1_macro"),
            _weighted_mean("precision_score").alias("precision_weighted"),
            accuracy.alias("recall_weighted"),
        )
    )


def build_classification_report(outcomes_df: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus macro and weighted averages."""
    scores_df = _compute_class_scores(outcomes_df)
    name = coalesce(class_name(col("label")), col("label").cast("string"))
    average_structs = [
        struct(
            lit(title).alias("class_name"),
            *(mean_fn(score).alias(score) for score in SCORES),
            F.sum("support").alias("support"),
        )
        for title, mean_fn in (("macro avg", avg), ("weighted avg", _weighted_mean))
    ]
    averages_df = scores_df.groupBy(MODEL).agg(array(*average_structs).alias("means"))
    per_class_df = scores_df.select(MODEL, name.alias("class_name"), *SCORES, "support")
    return per_class_df.unionByName(averages_df.select(MODEL, inline("means")))


def confusion_matrix(outcomes_df: DataFrame) -> DataFrame:
    """Build a confusion matrix per model: a row per actual class, a column per predicted class."""
    labels = list(range(N_CLASSES))
    valid_df = outcomes_df.where(
        col("actual").isin(labels) & col("prediction").isin(labels)
    )
    matches_row = col("actual") == col("row")
    count_cols = {
        f"predicted_{key}": _count_where(matches_row & (col("prediction") == label))
        for label, key in enumerate(CLASS_KEYS)
    }
    grouped = valid_df.withColumn("row", explode(lit(labels))).groupBy(MODEL, "row")
    return grouped.agg(
        *(count.alias(name) for name, count in count_cols.items())
    ).select(
        MODEL,
        col("row").alias("actual"),
        class_name(col("row")).alias("actual_name"),
        *count_cols,
    )


def roc_auc(predictions_df: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per class and the support-weighted mean.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    A running count of negatives over the distinct scores avoids comparing all pairs.
    """
    non_null_df = predictions_df.dropna(subset=list(PROBABILITY_COLUMNS))
    scores_df = non_null_df.where(col("actual").between(0, N_CLASSES - 1)).select(
        MODEL, "actual", posexplode(array(*PROBABILITY_COLUMNS)).alias("label", "score")
    )
    is_positive = col("actual") == col("label")
    counts_df = scores_df.groupBy(MODEL, "label", "score").agg(
        count_if(is_positive).alias("own"), count_if(~is_positive).alias("other")
    )
    cumulative_df = with_running_sums(counts_df, [MODEL, "label"], ["score"], ["other"])
    negative_fraction_below = try_divide(
        col("other_so_far") - col("other") / 2, col("other_total")
    )
    per_class_df = cumulative_df.groupBy(MODEL, "label").agg(
        try_divide(F.sum(col("own") * negative_fraction_below), F.sum("own")).alias(
            "auc"
        ),
        F.sum("own").alias("support"),
    )
    return per_class_df.groupBy(MODEL).agg(
        F.sum("support").alias("n_scored"),
        *(
            F.max(when(col("label") == label, col("auc"))).alias(f"auc_{key}")
            for label, key in enumerate(CLASS_KEYS)
        ),
        when(F.count("auc") == N_CLASSES, _weighted_mean("auc")).alias("auc_weighted"),
    )
