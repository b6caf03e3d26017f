"""Data loading and workspace helpers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators.cleaning import CodeList, clean
from kerbwatch.operators.features import add_row_features, build_feature_matrix
from kerbwatch.plans.outputs import MATRIX
from kerbwatch.sources.buckets import Buckets
from kerbwatch.sources.readers import read_records, read_table
from kerbwatch.sources.schemas import KEY
from kerbwatch.sources.workspace import Workspace

DATETIME_COLUMNS = ("date", "time")
COORDINATE_COLUMNS = ("latitude", "longitude")
RISK_FACTOR_COLUMNS = (
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "speed_limit",
    "urban_or_rural_area",
)


def load_code_list(spark: SparkSession, folder: str) -> CodeList:
    """Load the code-to-label lookup for coded columns."""
    return CodeList(read_table(spark, folder, "code_labels"))


def load_cleaned_collisions(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Load and clean the key, severity and given columns of the collisions table."""
    return clean(
        read_table(spark, folder, "collisions").select(
            KEY, "collision_severity", *columns
        )
    )


def load_collisions_with_features(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Return :func:`load_cleaned_collisions` with every feature derivable from its columns."""
    return add_row_features(load_cleaned_collisions(spark, folder, *columns))


def create_workspace_with_matrix(spark: SparkSession, folder: str) -> Workspace:
    """Create a scratch workspace containing the folder's feature matrix, built without validation."""
    workspace = Workspace.scratch(spark)
    cleaned = read_records(spark, folder).map(clean)
    workspace[MATRIX].publish(
        build_feature_matrix(cleaned, load_code_list(spark, folder)),
        buckets=Buckets.as_shuffled(spark, KEY),
    )
    return workspace
