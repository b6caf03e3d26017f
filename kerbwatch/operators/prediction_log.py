"""Summaries and alerts over the prediction log of deployed models.

``entry_id`` reflects insertion order. Except for :func:`deduplicate_entries`, the operators expect
a deduplicated log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    when,
)
from pyspark.sql.types import AtomicType

from kerbwatch.functions.numbers import flag, ratio
from kerbwatch.functions.severity import FATAL_LABEL, predicted_counts
from kerbwatch.operators.evaluation import MODEL
from kerbwatch.operators.ordering import top_per_group, add_row_index

# Number of recent predictions checked per model, and the fatal percentage above which to alert.
ALERT_WINDOW = 100
HIGH_FATAL_PERCENT = 10

# The log is replayed in chunks of this many entries, each in its own window partition.
REPLAY_CHUNK_SIZE = 8192

# Column prefix for each struct's fields in the flattened log.
PREFIXES = {"probabilities": "prob_", "features": "feat_"}


def deduplicate_entries(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate the log. Redelivered entries are exact copies, so only needed columns are shuffled."""
    return log.select("entry_id", *columns).distinct()


def flatten(log: DataFrame) -> DataFrame:
    """Flatten scalar struct fields into prefixed columns, dropping non-scalar fields such as arrays."""
    flattened_columns = [
        col(struct)[field.name].alias(prefix + field.name)
        for struct, prefix in PREFIXES.items()
        for field in log.schema[struct].dataType
        if isinstance(field.dataType, AtomicType)
    ]
    return log.select(
        *(name for name in log.columns if name not in PREFIXES), *flattened_columns
    )


def _count_correct() -> Column:
    return count_if(col("prediction") == col("actual"))


def is_high_fatal(fatal_count: Column, entry_count: Column | int) -> Column:
    """Return whether the percentage of fatal predictions exceeds ``HIGH_FATAL_PERCENT``."""
    return fatal_count * 100 > entry_count * HIGH_FATAL_PERCENT


def summarise(entries: DataFrame) -> DataFrame:
    """Return each model's volume, class counts, first and last timestamps by insertion order, and accuracy."""
    return entries.groupBy(MODEL).agg(
        count("*").alias("total_predictions"),
        *predicted_counts(),
        min_by("logged_at", "entry_id").alias("first_prediction"),
        max_by("logged_at", "entry_id").alias("last_prediction"),
        count("actual").alias("samples_with_actual"),
        ratio(_count_correct(), count("actual"), 4).alias("accuracy"),
    )


def daily_counts(entries: DataFrame) -> DataFrame:
    """Count predictions per model and calendar day. The counts are additive across batches."""
    return entries.groupBy(MODEL, col("logged_at").cast("date").alias("log_day")).agg(
        count("*").alias("total_predictions"),
        *predicted_counts(),
        count("actual").alias("labelled"),
        _count_correct().alias("correct"),
    )


def compute_daily_rates(counts: DataFrame) -> DataFrame:
    """Compute the fatal share, high-fatal alert and accuracy from the output of :func:`daily_counts`."""
    fatal_count = col("predicted_fatal")
    entry_count = col("total_predictions")
    metrics = {
        "fatal_share": ratio(fatal_count, entry_count),
        "high_fatal_alert": is_high_fatal(fatal_count, entry_count),
        "accuracy": ratio(col("correct"), col("labelled")),
    }
    return counts.withColumns(metrics).drop("labelled", "correct")


def get_recent_entries(
    entries: DataFrame, window_size: int = ALERT_WINDOW
) -> DataFrame:
    """Return the latest ``window_size`` entries for each model."""
    return top_per_group(entries, [MODEL], [desc("entry_id")], window_size, "age").drop(
        "age"
    )


def get_current_alerts(
    entries: DataFrame, window_size: int = ALERT_WINDOW
) -> DataFrame:
    """Flag models whose recent predictions exceed the fatal threshold or are all of one class.

    A model with fewer than ``window_size`` entries raises no alert.
    """
    entry_count = count("*")
    class_count = size(collect_set("prediction"))
    fatal_count = count_if(col("prediction") == FATAL_LABEL)
    return (
        get_recent_entries(entries, window_size)
        .groupBy(MODEL)
        .agg(
            F.max("entry_id").alias("last_entry_id"),
            entry_count.cast("int").alias("recent_count"),
            fatal_count.cast("int").alias("recent_fatal"),
            class_count.alias("recent_classes"),
            (
                (entry_count == window_size) & is_high_fatal(fatal_count, entry_count)
            ).alias("high_fatal_alert"),
            ((entry_count == window_size) & (class_count == 1)).alias(
                "single_class_alert"
            ),
        )
    )


def _find_alert_boundaries(entries: DataFrame, window_size: int) -> DataFrame:
    """Return the first and last entry of each alert run, distinguished by ``is_last``.

    Entries are indexed and split into overlapping chunks. Each chunk also includes the preceding
    ``window_size`` entries and the following entry, so it can be evaluated independently.
    """
    position = col("position")
    chunk_size = max(REPLAY_CHUNK_SIZE, window_size)
    chunk_ids = sequence(
        floor((position - 1) / chunk_size), floor((position + window_size) / chunk_size)
    )
    chunk_window = Window.partitionBy(MODEL, "stretch").orderBy("position")
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    prediction_changed = ~col("prediction").eqNullSafe(
        lag("prediction").over(chunk_window)
    )
    running_stats = (
        add_row_index(entries, [MODEL, "entry_id"], "position")
        .withColumn("stretch", explode(chunk_ids))
        .withColumn(
            "fatal", F.sum(flag(col("prediction") == FATAL_LABEL)).over(running_window)
        )
        .withColumn("changed", prediction_changed)
        .withColumn(
            "same_since", F.max(when(col("changed"), position)).over(running_window)
        )
    )
    has_full_window = row_number().over(chunk_window) >= window_size
    alerts = {
        "high_fatal": has_full_window
        & is_high_fatal(
            col("fatal") - lag("fatal", window_size, 0).over(chunk_window), window_size
        ),
        "single_class": position - col("same_since") + 1 >= window_size,
    }
    boundary_exprs = [
        when(
            col(alert) & ~offset_fn(alert, 1, False).over(chunk_window),
            F.struct(
                lit(alert).alias("alert"), lit(offset_fn is lead).alias("is_last")
            ),
        )
        for alert in alerts
        for offset_fn in (lag, lead)
    ]
    flagged_df = running_stats.withColumns(alerts).withColumns(
        {
            "edges": array(*boundary_exprs),
            "ends_log": lead("position").over(chunk_window).isNull(),
        }
    )
    deduplicated_df = flagged_df.where(col("stretch") == floor(position / chunk_size))
    boundaries = deduplicated_df.select(
        MODEL, "entry_id", "logged_at", "position", "ends_log", inline("edges")
    )
    return boundaries.dropna(subset="alert")


def build_alert_history(
    entries: DataFrame, window_size: int = ALERT_WINDOW
) -> DataFrame:
    """Return one row for each run of a model's consecutive entries during which an alert was active."""
    # Once sorted, starts and ends alternate, so each consecutive pair of boundaries defines one run.
    order_by = [MODEL, "alert", "position", "is_last"]
    boundaries = add_row_index(
        _find_alert_boundaries(entries, window_size), order_by, "edge"
    )
    runs = boundaries.groupBy(MODEL, "alert", expr("edge DIV 2").alias("run"))
    return runs.agg(
        F.min("entry_id").alias("first_entry_id"),
        F.max("entry_id").alias("last_entry_id"),
        (F.max("position") - F.min("position") + 1).alias("n_entries"),
        min_by("logged_at", "position").alias("raised_at"),
        F.max("ends_log").alias("still_on"),
    ).drop("run")
