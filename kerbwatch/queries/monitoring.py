"""Quality metrics, drift detection, alerts and training run tracking for deployed models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbwatch.functions.dates import week_start
from kerbwatch.functions.severity import CLASS_KEYS, PROBABILITY_COLUMNS
from kerbwatch.operators import drift, evaluation, prediction_log, tracking
from kerbwatch.operators.cleaning import clean, nullify_missing_codes
from kerbwatch.operators.evaluation import MODEL
from kerbwatch.plans.monitoring import check_drift, export_log, get_logged_inputs
from kerbwatch.plans.training import record_runs
from kerbwatch.sources.readers import read_table
from kerbwatch.sources.schemas import REQUEST
from kerbwatch.sources.workspace import Workspace

# Features tested for drift between the latest year and earlier years.
RELEASE_FEATURES = (
    "speed_limit",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "number_of_casualties",
    "latitude",
    "longitude",
)


def _read_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def _load_entries(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return prediction_log.deduplicate_entries(
        _read_prediction_log(spark, folder), MODEL, "prediction", *columns
    )


def _count_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.count_outcomes(_load_entries(spark, folder, "actual"))


def _load_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean(read_table(spark, folder, "collisions")).select(REQUEST.names)


def classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, F1, precision and recall for each logged model."""
    return evaluation.compute_overall_metrics(_count_outcomes(spark, folder))


def classifier_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each logged model and class."""
    return evaluation.build_classification_report(_count_outcomes(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a confusion matrix of actual versus predicted severity for each logged model."""
    return evaluation.confusion_matrix(_count_outcomes(spark, folder))


def classifier_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each logged model, per class and weighted."""
    class_column_pairs = zip(CLASS_KEYS, PROBABILITY_COLUMNS)
    probability_cols = [
        col("probabilities")[key].alias(column) for key, column in class_column_pairs
    ]
    return evaluation.roc_auc(
        prediction_log.deduplicate_entries(
            _read_prediction_log(spark, folder), MODEL, "actual", *probability_cols
        )
    )


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each model's prediction count, class distribution, time range and accuracy to date."""
    return prediction_log.summarise(_load_entries(spark, folder, "actual", "logged_at"))


def prediction_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each model's last 100 predictions for a high fatal rate or a single predicted class."""
    return prediction_log.get_current_alerts(_load_entries(spark, folder))


def prediction_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interval of the prediction log during which an alert was active."""
    return prediction_log.build_alert_history(_load_entries(spark, folder, "logged_at"))


def prediction_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the flattened prediction log to CSV and read it back."""
    return export_log(Workspace.scratch(spark), _read_prediction_log(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Run an exact drift test on each request field, comparing logged requests with the collisions."""
    current_df = get_logged_inputs(_read_prediction_log(spark, folder))
    return drift.run_drift_tests(
        _load_training_rows(spark, folder), current_df, REQUEST.names
    )


def drift_monitoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's drifted features and overall drift status."""
    return check_drift(
        Workspace.scratch(spark),
        _load_training_rows(spark, folder),
        _read_prediction_log(spark, folder),
    )


def weekly_drift_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly drift of the logged features against the collision baseline."""
    current_df = get_logged_inputs(
        _read_prediction_log(spark, folder),
        week_start(col("logged_at")).alias("week_start"),
    )
    baseline_df = _load_training_rows(spark, folder)
    return drift.estimate_drift_by_group(
        baseline_df, current_df, REQUEST.names, ["week_start"]
    )


def release_drift_by_force(spark: SparkSession, folder: str) -> DataFrame:
    """Test for feature drift between the latest year and earlier years, per police force."""
    raw_df = read_table(spark, folder, "collisions")
    is_latest_year = col("collision_year") == lit(
        raw_df.agg(F.max("collision_year")).first()[0]
    )
    baseline_df, current_df = (
        nullify_missing_codes(df.select("police_force", *RELEASE_FEATURES)).dropna(
            subset="police_force"
        )
        for df in (raw_df.where(~is_latest_year), raw_df.where(is_latest_year))
    )
    return drift.run_drift_tests(
        baseline_df, current_df, RELEASE_FEATURES, ["police_force"]
    )


def run_tracking_append(spark: SparkSession, folder: str) -> DataFrame:
    """Record the training runs in a tracking table, one entry per parameter and metric."""
    entries_df = record_runs(
        Workspace.scratch(spark), read_table(spark, folder, "model_runs")
    )
    return entries_df.drop("run_name", "started_at")


def best_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's best training run by weighted F1."""
    return tracking.best_runs(read_table(spark, folder, "model_runs"))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the models in each experiment using their latest runs."""
    leaderboard_df = tracking.leaderboard(read_table(spark, folder, "model_runs"))
    return Workspace.scratch(spark)["reports/leaderboard"].publish(
        leaderboard_df, "csv"
    )
