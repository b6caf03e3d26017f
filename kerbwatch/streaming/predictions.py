"""Monitor the prediction log stream: alerts over the last 100 predictions, and daily class distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from kerbwatch.operators import prediction_log
from kerbwatch.operators.evaluation import MODEL
from kerbwatch.session import create_small_dataframe
from kerbwatch.sources.schemas import LONG, TIMESTAMP_NTZ, PREDICTION_LOG, build_schema
from kerbwatch.sources.workspace import Workspace
from kerbwatch.streaming.batches import DailyLog, add_to_totals, start

ALERTS_PATH = "streams/alerts"
CLASS_SHARE_PATH = "streams/class_share"


def get_prediction_log(workspace: Workspace) -> DailyLog:
    """Return the prediction log written by :func:`start_alerts_stream`."""
    return DailyLog(
        workspace, f"{ALERTS_PATH}/log", PREDICTION_LOG, "entry_id", "logged_at"
    )


def start_alerts_stream(
    workspace: Workspace, entries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that stores deduplicated entries and updates each model's recent entries and alerts."""
    recent = workspace[f"{ALERTS_PATH}/recent"]

    def process_batch(df: DataFrame, batch_id: int) -> None:
        new_df = (
            get_prediction_log(workspace)
            .append(df.distinct(), batch_id)
            .select(MODEL, "entry_id", "prediction")
        )
        counts = new_df.groupBy(MODEL).agg(count("*").alias("total_predictions"))
        totals = add_to_totals(
            workspace[f"{ALERTS_PATH}/totals"], counts, [MODEL], batch_id
        )
        candidates = new_df.unionByName(recent.read()) if recent.exists() else new_df
        latest = recent.publish(
            prediction_log.get_recent_entries(candidates), version=batch_id
        )
        state = prediction_log.get_current_alerts(latest).join(totals, MODEL)
        workspace[f"{ALERTS_PATH}/state"].publish(state, version=batch_id)

    return start(entries, workspace, ALERTS_PATH, process_batch, interval)


def read_alert_state(workspace: Workspace) -> DataFrame:
    """Read each model's alerts and prediction count as of the latest batch; empty if no batch has run."""
    if (state := workspace[f"{ALERTS_PATH}/state"]).exists():
        return state.read()
    empty_df = prediction_log.get_recent_entries(
        create_small_dataframe(workspace.spark, [], PREDICTION_LOG)
    )
    return prediction_log.get_current_alerts(empty_df).withColumn(
        "total_predictions", lit(0).cast("bigint")
    )


def start_class_share_stream(
    workspace: Workspace, entries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream of counts per model and day. Late entries update their event date, with no cutoff."""
    key_schema = build_schema(entry_id=LONG, logged_at=TIMESTAMP_NTZ)
    dedup_log = DailyLog(
        workspace, f"{CLASS_SHARE_PATH}/seen", key_schema, *key_schema.names
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        counts = prediction_log.daily_counts(dedup_log.append(df.distinct(), batch_id))
        add_to_totals(
            workspace[f"{CLASS_SHARE_PATH}/days"], counts, [MODEL, "log_day"], batch_id
        )

    projected = entries.select(*key_schema.names, MODEL, "prediction", "actual")
    return start(projected, workspace, CLASS_SHARE_PATH, process_batch, interval)


def read_class_share(workspace: Workspace) -> DataFrame:
    """Read the latest class distribution, fatal alert and accuracy per model and day; empty if no batch has run."""
    if (daily_counts := workspace[f"{CLASS_SHARE_PATH}/days"]).exists():
        return prediction_log.compute_daily_rates(daily_counts.read())
    empty_df = create_small_dataframe(workspace.spark, [], PREDICTION_LOG)
    return prediction_log.compute_daily_rates(prediction_log.daily_counts(empty_df))
