"""Annual out-of-time validation: train a model on earlier years and evaluate it on the latest year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from kerbwatch.models.training import prepare_examples
from kerbwatch.operators import drift
from kerbwatch.operators.cleaning import nullify_infinities
from kerbwatch.operators.sampling import get_labelled_collisions
from kerbwatch.plans.training import report_quality, train_model
from kerbwatch.session import create_small_dataframe
from kerbwatch.settings import ReleaseSettings, TrainingSettings
from kerbwatch.sources.workspace import Workspace

YEAR = "collision_year"
VERDICT_SCHEMA = (
    "release_year int, n_earlier bigint, n_release bigint, holdout_accuracy double, accuracy double,"
    " f1_weighted double, fatal_recall double, roc_auc double, below_threshold boolean,"
    " compared_count int, drifted_features array<string>, overall_drift boolean"
)


def check_release(
    workspace: Workspace,
    matrix: DataFrame,
    thresholds: ReleaseSettings = ReleaseSettings(),
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit boosted trees on a stored matrix's earlier years and evaluate them on its latest year.

    Feature selection, encoding and the split use only the earlier years. Returns one row of model
    metrics and numeric feature drift, or no rows if either period has no labelled collisions.
    The classification report, confusion matrix and drift test results are published under ``release/``.
    """
    spark = workspace.spark
    latest_year = matrix.agg(F.max(YEAR)).first()[0]
    is_latest = col(YEAR) == lit(latest_year)
    baseline = get_labelled_collisions(matrix).where(~is_latest)
    release = get_labelled_collisions(matrix).where(is_latest)
    row_counts = baseline.count(), release.count()
    if not all(row_counts):
        return create_small_dataframe(spark, [], VERDICT_SCHEMA)

    run = train_model(
        workspace,
        "boosted",
        prepare_examples(baseline, training),
        training,
        "earlier_years",
    )
    metrics = report_quality(
        workspace, "release", run.model.name, run.model.predict(release)
    )
    fatal_metrics = (
        workspace["release/classes"].read().where("class_name = 'Fatal'").first()
    )

    drift_columns = [name for name in run.model.inputs.medians if name != YEAR]
    datasets = map(nullify_infinities, (baseline, release))
    test_results = drift.run_drift_tests(
        *datasets, drift_columns, significance=thresholds.drift_threshold
    )
    test_results = workspace["release/drift_tests"].publish(
        test_results.withColumn("checked_at", current_timestamp())
    )
    summary_row = (
        latest_year,
        *row_counts,
        run.metrics["accuracy"],
        metrics["accuracy"],
        metrics["f1_weighted"],
        fatal_metrics.recall_score if fatal_metrics else 0.0,
        metrics["roc_auc_ovr"],
        metrics["accuracy"] < thresholds.performance_threshold,
        len(drift_columns),
        *drift.summarise_drift(test_results)
        .select("drifted_features", "overall_drift")
        .first(),
    )
    return workspace["release/verdict"].publish(
        create_small_dataframe(spark, [summary_row], VERDICT_SCHEMA)
    )
