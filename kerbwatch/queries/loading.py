"""Ingestion queries for CSV deliveries and amendments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.operators.joins import shuffled
from kerbwatch.plans.amendments import merge_updates, refresh_matrix
from kerbwatch.plans.deliveries import load_valid_deliveries, ingest_lines
from kerbwatch.plans.outputs import MATRIX
from kerbwatch.queries.common import load_code_list, create_workspace_with_matrix
from kerbwatch.sources.readers import read_records, read_table
from kerbwatch.sources.schemas import KEY
from kerbwatch.sources.workspace import Workspace


def _ingest(spark: SparkSession, folder: str, record_kind: str) -> DataFrame:
    lines_df = read_table(spark, folder, "delivery_lines")
    return ingest_lines(Workspace.scratch(spark), lines_df, record_kind)


def collision_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each collision CSV line into typed fields and a parse status."""
    return _ingest(spark, folder, "collision")


def vehicle_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each vehicle CSV line into typed fields and a parse status."""
    return _ingest(spark, folder, "vehicle")


def casualty_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each casualty CSV line into typed fields and a parse status."""
    return _ingest(spark, folder, "casualty")


def delivery_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each delivery's three files as a unit. Return one validation result per delivery."""
    return load_valid_deliveries(
        Workspace.scratch(spark), read_table(spark, folder, "delivery_lines")
    )


def collision_update_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert amendments into the raw collisions, marking each row as kept, updated or inserted."""
    collisions_df = read_table(spark, folder, "collisions")
    updates_df = read_table(spark, folder, "collision_updates")
    return merge_updates(Workspace.scratch(spark), collisions_df, updates_df).drop(
        "amended_at"
    )


def feature_matrix_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply amendments to a stored feature matrix. Return selected features and the previous danger score."""
    workspace = create_workspace_with_matrix(spark, folder)
    records = read_records(spark, folder)
    old_scores_df = (
        workspace[MATRIX]
        .read()
        .select(KEY, col("danger_score").alias("old_danger_score"))
    )
    updates_df = read_table(spark, folder, "collision_updates")
    codes = load_code_list(spark, folder)
    refreshed_df = refresh_matrix(
        workspace, updates_df, records.vehicles, records.casualties, codes
    )
    return refreshed_df.join(shuffled(old_scores_df), KEY, "left").select(
        KEY,
        "merge_action",
        "collision_severity",
        "hour",
        "old_danger_score",
        "danger_score",
        "lat_bin",
        "avg_driver_age",
        "pedestrian_count",
    )
