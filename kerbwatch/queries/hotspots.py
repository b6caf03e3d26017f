"""Neighbour and hotspot queries and reports, using a 0.5 km radius and a minimum of 5 collisions."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import clustering, hotspots
from kerbwatch.operators.clustering import CLUSTER
from kerbwatch.operators.facets import LABEL_FACETS, Selection
from kerbwatch.operators.neighbours import add_neighbour_counts
from kerbwatch.plans.amendments import refresh_hotspots
from kerbwatch.plans.dashboard import collision_map, hotspot_page
from kerbwatch.plans.hotspots import analyse_hotspots
from kerbwatch.plans.outputs import (
    FORCE_HOTSPOTS,
    HOURLY_HOTSPOTS,
    MATRIX,
    TOP_HOTSPOTS,
)
from kerbwatch.queries.common import (
    RISK_FACTOR_COLUMNS,
    DATETIME_COLUMNS,
    COORDINATE_COLUMNS,
    load_cleaned_collisions,
    load_code_list,
    load_collisions_with_features,
    create_workspace_with_matrix,
)
from kerbwatch.queries.reports import SEVERE_ON_MAIN_ROADS
from kerbwatch.settings import HotspotSettings
from kerbwatch.sources.readers import read_records, read_table
from kerbwatch.sources.schemas import KEY
from kerbwatch.sources.workspace import Workspace

SETTINGS = HotspotSettings()
CLUSTER_STATS_COLUMNS = (
    *COORDINATE_COLUMNS,
    *RISK_FACTOR_COLUMNS,
    "number_of_casualties",
    "police_force",
)


def _cluster_collisions(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return clustering.add_clusters(
        load_cleaned_collisions(spark, folder, *COORDINATE_COLUMNS, *columns), SETTINGS
    )


def _cluster_collisions_with_features(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.add_clusters(
        load_collisions_with_features(spark, folder, *CLUSTER_STATS_COLUMNS), SETTINGS
    )


def _rank_hotspots(clustered: DataFrame) -> DataFrame:
    return hotspots.rank_clusters(hotspots.cluster_statistics(clustered))


def collision_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return neighbour counts within 500 metres and nearest-neighbour distance per geolocated collision."""
    with_neighbours = add_neighbour_counts(
        load_cleaned_collisions(spark, folder, *COORDINATE_COLUMNS), SETTINGS.radius_km
    )
    return with_neighbours.select(KEY, "neighbours", "fatal_neighbours", "nearest_km")


def hotspot_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Return each collision's hotspot cluster and point role: core, border, noise or unlocated."""
    return _cluster_collisions(spark, folder).select(KEY, CLUSTER, "point_role")


def hotspot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of hotspots and the share of collisions they contain."""
    return clustering.coverage(_cluster_collisions(spark, folder))


def hotspot_cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the size, centre, extent, severities, casualties and conditions of each hotspot."""
    return hotspots.cluster_statistics(_cluster_collisions_with_features(spark, folder))


def hotspot_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the distance in kilometres from each hotspot's centre to its collisions."""
    return hotspots.cluster_extent(_cluster_collisions(spark, folder))


def hotspot_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk score, rank and tier of each hotspot."""
    ranking = _rank_hotspots(_cluster_collisions_with_features(spark, folder))
    return ranking.select(
        CLUSTER, "collision_count", "risk_score", "risk_rank", "risk_tier"
    )


def top_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Report the 20 highest-risk hotspots with their location and risk profile."""
    report = hotspots.top_hotspots(
        _rank_hotspots(_cluster_collisions_with_features(spark, folder)),
        SETTINGS.report_size,
    )
    return Workspace.scratch(spark)[TOP_HOTSPOTS].publish(report, "csv")


def hotspot_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row national summary of hotspots."""
    return hotspots.risk_profile(
        _rank_hotspots(_cluster_collisions_with_features(spark, folder))
    )


def force_hotspot_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report hotspot collision counts and hotspot risk for each police force."""
    clustered = _cluster_collisions_with_features(spark, folder)
    report = hotspots.force_summary(clustered, _rank_hotspots(clustered))
    return Workspace.scratch(spark)[FORCE_HOTSPOTS].publish_report(report)


def force_top_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each police force's ten highest-risk hotspots with their national rank."""
    clustered = _cluster_collisions_with_features(spark, folder)
    return hotspots.force_top_hotspots(clustered, _rank_hotspots(clustered))


def hourly_hotspot_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Report collision counts inside and outside hotspots for each hour of the day."""
    report = hotspots.hourly_pattern(
        _cluster_collisions(spark, folder, *DATETIME_COLUMNS)
    )
    return Workspace.scratch(spark)[HOURLY_HOTSPOTS].publish_report(report)


def hotspot_tier_fatality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hotspot tier's fatal rate with the national average."""
    clustered = _cluster_collisions_with_features(spark, folder)
    return hotspots.tier_fatality(
        load_cleaned_collisions(spark, folder), _rank_hotspots(clustered)
    )


def hotspot_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run hotspot analysis on a stored matrix and return each collision with its hotspot's risk metrics."""
    return analyse_hotspots(
        create_workspace_with_matrix(spark, folder), SETTINGS
    ).select(
        KEY,
        CLUSTER,
        "is_in_hotspot",
        "cluster_collision_count",
        "cluster_fatality_rate",
        "cluster_serious_rate",
        "cluster_risk_score",
        "cluster_risk_tier",
    )


def dashboard_hotspot_page(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard's hotspot page from stored hotspot results, using the default filters."""
    workspace = Workspace.scratch(spark)
    workspace[MATRIX].publish(
        load_collisions_with_features(
            spark, folder, *CLUSTER_STATS_COLUMNS, *DATETIME_COLUMNS
        )
    )
    analyse_hotspots(workspace, SETTINGS)
    return hotspot_page(workspace)


def dashboard_collision_map(
    spark: SparkSession, folder: str, selection: Selection = SEVERE_ON_MAIN_ROADS
) -> DataFrame:
    """Return up to 5,000 selected collisions from a stored hotspot matrix for the hotspot page's map."""
    workspace = Workspace.scratch(spark)
    collisions = load_collisions_with_features(
        spark, folder, *CLUSTER_STATS_COLUMNS, *DATETIME_COLUMNS, "first_road_class"
    )
    workspace[MATRIX].publish(
        load_code_list(spark, folder).add_labels(collisions, LABEL_FACETS)
    )
    analyse_hotspots(workspace, SETTINGS)
    return collision_map(workspace, selection)


def hotspot_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh stored hotspots with the amendments and report how their collisions were reassigned."""
    workspace = create_workspace_with_matrix(spark, folder)
    records = read_records(spark, folder)
    analyse_hotspots(workspace, SETTINGS)
    updates = read_table(spark, folder, "collision_updates")
    codes = load_code_list(spark, folder)
    return refresh_hotspots(
        workspace, updates, records.vehicles, records.casualties, codes
    )
