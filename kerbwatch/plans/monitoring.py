"""Check deployed models' logged inputs for drift, and export the prediction log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, current_timestamp

from kerbwatch.operators import drift
from kerbwatch.operators.cleaning import nullify_infinities, nullify_missing_codes
from kerbwatch.operators.evaluation import MODEL
from kerbwatch.operators.prediction_log import flatten, deduplicate_entries
from kerbwatch.operators.profiling import describe_numeric_columns
from kerbwatch.session import run_in_parallel, materialize
from kerbwatch.sources.schemas import REQUEST
from kerbwatch.sources.workspace import Workspace


def get_logged_inputs(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the request fields from the deduplicated log, with missing codes as null."""
    fields = [f"features.{name}" for name in REQUEST.names]
    return nullify_missing_codes(
        deduplicate_entries(log, *columns, *fields).drop("entry_id")
    )


def check_drift(
    workspace: Workspace, training_rows: DataFrame, log: DataFrame
) -> DataFrame:
    """Compare logged inputs with the cleaned collisions and return one drift summary per model.

    Also publishes the baseline statistics and the individual, timestamped test results.
    """
    inputs = materialize(get_logged_inputs(log, MODEL))
    columns = drift.get_shared_numeric_columns(training_rows, inputs)
    baseline = training_rows.select(columns)

    def publish_test_results() -> DataFrame:
        test_results = drift.run_drift_tests_by_group(
            baseline, inputs, columns, [MODEL]
        )
        return workspace["drift/tests"].publish(
            test_results.withColumn("checked_at", current_timestamp())
        )

    def publish_statistics() -> None:
        workspace["drift/baseline"].publish(
            describe_numeric_columns(nullify_infinities(baseline))
        )

    test_results = run_in_parallel(
        workspace.spark, [publish_test_results, publish_statistics]
    )[0]
    entry_counts = inputs.groupBy(MODEL).agg(count("*").alias("n_entries"))
    return workspace["drift/verdicts"].publish(
        entry_counts.join(drift.summarise_drift(test_results, [MODEL]), MODEL)
    )


def export_log(workspace: Workspace, log: DataFrame) -> DataFrame:
    """Export the flattened log to a new timestamped CSV folder, unless it is empty, and return its rows."""
    flattened = flatten(log).distinct()
    return (
        flattened
        if log.isEmpty()
        else workspace["exports/prediction_log"].publish(flattened, "csv")
    )
