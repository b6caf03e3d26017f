"""Incrementally update monthly totals per police force as collisions are amended or reported late.

Current records are bucketed by key, and each micro-batch reads and rewrites only the affected buckets.
When an amendment is applied, the record that it replaces is subtracted from the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from kerbwatch.operators import amendments
from kerbwatch.operators.cleaning import clean
from kerbwatch.operators.rates import get_measures
from kerbwatch.session import materialize
from kerbwatch.sources.keyed import KeyedTable
from kerbwatch.sources.schemas import KEY
from kerbwatch.sources.workspace import Workspace
from kerbwatch.streaming.batches import add_to_totals, start

TOTALS_PATH = "streams/collision_totals"

GROUP_KEYS = ["police_force", "month_start"]
MEASURE_COLUMNS = (
    "collision_count",
    "fatal_count",
    "serious_count",
    "total_casualties",
)
SOURCE_COLUMNS = (
    KEY,
    "police_force",
    "date",
    "time",
    "collision_severity",
    "number_of_casualties",
)


def aggregate_by_force_month(collisions: DataFrame) -> DataFrame:
    """Aggregate raw collisions by police force and month, dropping rows where either is null."""
    valid_df = clean(collisions.select(*SOURCE_COLUMNS)).dropna(
        subset=["police_force", "month"]
    )
    with_month = valid_df.withColumn("month_start", trunc("date", "month"))
    return with_month.groupBy(*GROUP_KEYS).agg(*get_measures(*MEASURE_COLUMNS))


def _get_records_table(workspace: Workspace) -> KeyedTable:
    return KeyedTable(workspace[f"{TOTALS_PATH}/records"], KEY)


def start_totals_stream(
    workspace: Workspace,
    collisions: DataFrame,
    updates: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts ``updates`` and adjusts the totals; ``collisions`` is only the initial load."""
    totals = workspace[f"{TOTALS_PATH}/totals"]
    records = _get_records_table(workspace)
    if not records.exists():
        records.create(amendments.with_provenance(collisions), collisions.count())
    if not totals.exists():
        totals.publish(aggregate_by_force_month(records.read()), version=0)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        workspace[f"{TOTALS_PATH}/ignored"].append_new(
            amendments.rejected_updates(df), ["update_id"]
        )
        latest_updates = materialize(amendments.winning_updates(df))
        existing_records = records.read_near(latest_updates)
        changes = materialize(
            amendments.effective_changes(existing_records, latest_updates)
        )
        replaced_totals = aggregate_by_force_month(
            amendments.rows_with_keys_of(existing_records, changes)
        )
        retractions = replaced_totals.withColumns(
            {name: -col(name) for name in MEASURE_COLUMNS}
        )
        # Update the totals first: once the records are upserted, a replayed batch no longer detects the changes.
        add_to_totals(
            totals,
            aggregate_by_force_month(changes).unionByName(retractions),
            GROUP_KEYS,
            batch_id,
        )
        records.replace(changes)

    return start(updates, workspace, TOTALS_PATH, process_batch, interval)


def read_current_totals(workspace: Workspace) -> DataFrame:
    """Read the totals by police force and month as of the latest batch."""
    return workspace[f"{TOTALS_PATH}/totals"].read()


def read_current_records(workspace: Workspace) -> DataFrame:
    """Read the current record for each collision as of the latest batch."""
    return _get_records_table(workspace).read()
