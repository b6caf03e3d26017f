"""Count, rate and filter queries for the dashboard and the exploratory report."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import facets, rates, sampling
from kerbwatch.operators.cleaning import LABEL_SUFFIX, clean
from kerbwatch.operators.correlation import correlation_matrix
from kerbwatch.plans import dashboard
from kerbwatch.plans.outputs import MATRIX
from kerbwatch.queries.common import (
    RISK_FACTOR_COLUMNS,
    DATETIME_COLUMNS,
    COORDINATE_COLUMNS,
    load_cleaned_collisions,
    load_code_list,
    load_collisions_with_features,
)
from kerbwatch.sources.readers import read_records
from kerbwatch.sources.schemas import KEY
from kerbwatch.sources.workspace import Workspace

FILTER_SOURCE_COLUMNS = (
    *DATETIME_COLUMNS,
    "urban_or_rural_area",
    "first_road_class",
    "weather_conditions",
    "speed_limit",
)
FLAG_SOURCE_COLUMNS = (
    *RISK_FACTOR_COLUMNS,
    *DATETIME_COLUMNS,
    "day_of_week",
    "junction_detail",
)

# Fatal and serious daytime collisions on main roads, excluding winter.
SEVERE_ON_MAIN_ROADS = facets.Selection(
    severities=("Fatal", "Serious"),
    areas=("Urban", "Rural"),
    road_classes=("M road", "A road", "B road"),
    weather=("Clear", "Rain", "Unknown"),
    months=(3, 11),
    hours=(6, 21),
    speed_limits=(30, 40, 60),
)


def _load_labelled_collisions(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return load_code_list(spark, folder).add_labels(
        load_cleaned_collisions(spark, folder, *columns)
    )


def _create_dashboard_workspace(spark: SparkSession, folder: str) -> Workspace:
    """Create a scratch workspace and publish a feature matrix with the dashboard's columns."""
    columns = (
        *RISK_FACTOR_COLUMNS,
        *DATETIME_COLUMNS,
        "day_of_week",
        "first_road_class",
        "number_of_casualties",
    )
    matrix_df = load_code_list(spark, folder).add_labels(
        load_collisions_with_features(spark, folder, *columns)
    )
    workspace = Workspace.scratch(spark)
    workspace[MATRIX].publish(matrix_df)
    return workspace


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return collision counts and percentages by severity, plus total casualties."""
    return rates.headline_kpis(
        load_cleaned_collisions(spark, folder, "number_of_casualties")
    )


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the collision count and percentage for each severity label."""
    return rates.severity_distribution(_load_labelled_collisions(spark, folder))


def hourly_fatal_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the collision count and fatal rate by hour, flagging the peak hour for each metric."""
    return rates.hourly_fatal_rate(
        load_cleaned_collisions(spark, folder, *DATETIME_COLUMNS)
    )


def weekday_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return collision counts by day of week, with day names."""
    return rates.weekday_collisions(
        load_cleaned_collisions(spark, folder, "day_of_week")
    )


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and fatal collision counts by month of year."""
    return rates.monthly_trend(
        load_cleaned_collisions(spark, folder, *DATETIME_COLUMNS)
    )


def speed_limit_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return collision counts and fatal and serious rates by speed limit."""
    return rates.severity_rates_by(
        load_cleaned_collisions(spark, folder, "speed_limit"), "speed_limit"
    )


def danger_score_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return fatal and serious rates by danger score (the number of risk factors present)."""
    return rates.severity_rates_by(
        load_collisions_with_features(spark, folder, *RISK_FACTOR_COLUMNS),
        "danger_score",
    )


def condition_fatal_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return fatal rates by light, weather and road surface condition."""
    return rates.condition_fatal_rates(
        _load_labelled_collisions(spark, folder, *rates.CONDITION_FIELDS)
    )


def flag_fatal_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fatal rate with and without each of the eight risk flags."""
    return rates.flag_fatal_rates(
        load_collisions_with_features(spark, folder, *FLAG_SOURCE_COLUMNS)
    )


def fatal_rate_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return fatal rate ratios for night vs. day, rural vs. urban and 60 vs. 20 mph."""
    columns = (*DATETIME_COLUMNS, "urban_or_rural_area", "speed_limit")
    return rates.fatal_rate_ratios(
        load_collisions_with_features(spark, folder, *columns)
    )


def road_user_fatal_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return fatal rates for collisions involving HGVs, two-wheelers and vulnerable road users."""
    return rates.road_user_fatal_rates(read_records(spark, folder).map(clean))


def condition_combination_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Rank condition combinations by fatal rate, with the police force where each is most common."""
    collisions = load_collisions_with_features(
        spark, folder, *RISK_FACTOR_COLUMNS, "police_force"
    )
    return rates.condition_combination_risk(collisions)


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation matrix of severity and twelve risk features."""
    columns = (
        *FLAG_SOURCE_COLUMNS,
        "first_road_class",
        "number_of_vehicles",
        "number_of_casualties",
    )
    return correlation_matrix(load_collisions_with_features(spark, folder, *columns))


def map_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of 5,000 collisions for the map."""
    return sampling.sample_map_points(
        load_cleaned_collisions(spark, folder, *COORDINATE_COLUMNS)
    )


def facet_filter(
    spark: SparkSession, folder: str, selection: facets.Selection = SEVERE_ON_MAIN_ROADS
) -> DataFrame:
    """Return the collisions matching the dashboard's seven filters, with the match count."""
    label_columns = [facet + LABEL_SUFFIX for facet in facets.LABEL_FACETS]
    df = _load_labelled_collisions(spark, folder, *FILTER_SOURCE_COLUMNS).select(
        KEY, *label_columns, "month", "hour", "speed_limit"
    )
    return facets.select_collisions(df, selection)


def facet_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the options for each dashboard filter, with their sort order."""
    return facets.get_facet_options(
        _load_labelled_collisions(spark, folder, *FILTER_SOURCE_COLUMNS)
    )


def dashboard_overview(
    spark: SparkSession, folder: str, selection: facets.Selection = facets.Selection()
) -> DataFrame:
    """Compute all metrics for the dashboard's overview page from a stored feature matrix."""
    return dashboard.overview_page(
        _create_dashboard_workspace(spark, folder), selection
    )


def dashboard_conditions_page(
    spark: SparkSession, folder: str, selection: facets.Selection = facets.Selection()
) -> DataFrame:
    """Compute all metrics for the dashboard's conditions page from a stored feature matrix."""
    return dashboard.conditions_page(
        _create_dashboard_workspace(spark, folder), selection
    )
