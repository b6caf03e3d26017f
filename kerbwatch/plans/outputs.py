"""Names of the workspace outputs that one job publishes and another reads."""

import logging

from pyspark.sql import DataFrame

from kerbwatch.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from kerbwatch.sources.workspace import MissingOutputError, Workspace, get_version_name

log = logging.getLogger(__name__)

MATRIX = "feature_matrix"
HOTSPOT_MATRIX = "hotspot_matrix"
CLUSTER_STATISTICS = "reports/cluster_statistics"
TOP_HOTSPOTS = "reports/top_hotspots"
FORCE_HOTSPOTS = "reports/force_hotspots"
HOURLY_HOTSPOTS = "reports/hourly_hotspots"
MODEL_COMPARISON = "reports/model_comparison"
FEATURE_IMPORTANCE = "reports/feature_importance"
FEATURE_LIST = "reports/feature_list"
RUN_ENTRIES = "tracking/run_entries"

CLUSTER_STATISTICS_SCHEMA = build_schema(
    hotspot_cluster=INT,
    collision_count=LONG,
    center_lat=DOUBLE,
    center_lon=DOUBLE,
    fatal_count=LONG,
    serious_count=LONG,
    slight_count=LONG,
    avg_casualties=DOUBLE,
    total_casualties=LONG,
    avg_speed_limit=DOUBLE,
    pct_dark=DOUBLE,
    pct_wet=DOUBLE,
    pct_rural=DOUBLE,
    avg_danger_score=DOUBLE,
    lat_spread=DOUBLE,
    lon_spread=DOUBLE,
    fatality_rate=DOUBLE,
    serious_rate=DOUBLE,
    risk_score=DOUBLE,
    risk_rank=INT,
    risk_tier=TEXT,
)


def load_hotspot_matrix(workspace: Workspace) -> DataFrame:
    """Load the hotspot matrix; raise ``MissingOutputError`` if it was built from an older feature matrix."""
    hotspot_output = workspace[HOTSPOT_MATRIX]
    matrix_output = workspace[MATRIX]
    if matrix_output.exists() and hotspot_output.manifest().get(
        "source"
    ) != get_version_name(matrix_output.latest()):
        log.warning(
            "The hotspots belong to an older feature matrix and are not used; find them again."
        )
        raise MissingOutputError(
            f"{hotspot_output.path} is older than {matrix_output.path}."
        )
    return hotspot_output.read()


def load_latest_matrix(workspace: Workspace) -> DataFrame:
    """Load the latest feature matrix, with hotspot columns if they were published for that version."""
    try:
        return load_hotspot_matrix(workspace)
    except MissingOutputError:
        return workspace.first_of(MATRIX).read()
