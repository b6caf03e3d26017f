"""Validation, cleaning and profiling of the collision, vehicle and casualty tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, array_compact, col, concat, every, lit, when

from kerbwatch.functions.numbers import flag
from kerbwatch.operators import profiling, validation
from kerbwatch.operators.cleaning import (
    clean,
    nullify_infinities,
    nullify_missing_codes,
)
from kerbwatch.plans.matrix import publish_cleaned
from kerbwatch.queries.common import load_code_list
from kerbwatch.session import run_in_parallel, repartition_if_few_splits
from kerbwatch.sources.readers import Records, read_records, read_table
from kerbwatch.sources.workspace import Workspace


def _run_table_checks(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return validation.run_checks(**{table: read_table(spark, folder, table)})


def collision_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw collisions: primary key, severity, coordinates, speed limits and sparse columns."""
    amount = col("amount")
    violations = when(col("check_name") == "non_empty", flag(amount == 0)).otherwise(
        amount
    )
    return _run_table_checks(spark, folder, "collisions").select(
        "check_name", "status", violations.alias("violations"), "offenders"
    )


def casualty_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw casualties: row count, collision coverage, age range and severity codes."""
    min_max_values = array_compact(array("min_value", "max_value"))
    found_values = concat(min_max_values, col("offenders").cast("array<int>"))
    return _run_table_checks(spark, folder, "casualties").select(
        "check_name", "status", "amount", found_values.alias("found_values")
    )


def vehicle_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw vehicles: row count, collision coverage, driver ages and engine capacity."""
    return _run_table_checks(spark, folder, "vehicles").drop("subject", "offenders")


def join_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise referential integrity between collisions and their vehicles and casualties."""
    return validation.link_summary(read_records(spark, folder))


def unlinked_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of orphaned child records and of collisions with no child records."""
    return validation.unlinked_keys(read_records(spark, folder))


def validation_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report validation failures and warnings before and after cleaning. Only raw data failures block a run."""
    raw_records = read_records(spark, folder)
    cleaned_sources = raw_records.map(lambda df: clean(df).select(df.columns))
    cleaned_records = Records(
        *run_in_parallel(
            spark,
            [partial(profiling.drop_constant_columns, df) for df in cleaned_sources],
        )
    )
    raw_checks_df, cleaned_checks_df = (
        validation.run_checks(**records._asdict()).withColumn("stage", lit(stage))
        for stage, records in (("raw", raw_records), ("cleaned", cleaned_records))
    )
    may_proceed = every(col("is_valid") | (col("stage") != "raw")).over(
        Window.partitionBy()
    )
    results_df = validation.verdicts(
        raw_checks_df.unionByName(cleaned_checks_df), ["stage", "subject"]
    )
    return results_df.withColumn("may_proceed", may_proceed)


def _clean_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    cleaned_df = load_code_list(spark, folder).add_labels(
        clean(read_table(spark, folder, table))
    )
    publish_cleaned(Workspace.scratch(spark), table, cleaned_df)
    return cleaned_df


def clean_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean collisions: nullify missing-value codes, parse dates and times, and add labels."""
    return _clean_table(spark, folder, "collisions")


def clean_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean vehicles: nullify missing-value codes, enforce plausible ages and engine sizes, and add labels."""
    return _clean_table(spark, folder, "vehicles")


def clean_casualties(spark: SparkSession, folder: str) -> DataFrame:
    """Clean casualties: nullify missing-value codes, enforce plausible ages, and add labels."""
    return _clean_table(spark, folder, "casualties")


def column_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report constant, sparse and integer-valued columns, and publish the cleaned tables."""
    workspace = Workspace.scratch(spark)
    records = read_records(spark, folder)

    def clean_and_publish(name: str, table: DataFrame) -> None:
        non_constant_df = profiling.drop_constant_columns(nullify_missing_codes(table))
        workspace[f"tidied/{name}"].publish(
            profiling.cast_whole_numbers(non_constant_df)
        )

    audit_tasks = [partial(profiling.audit_columns, df) for df in records]
    results = run_in_parallel(
        spark,
        [
            *audit_tasks,
            *(partial(clean_and_publish, *item) for item in records.items()),
        ],
    )
    return profiling.union_table_results(dict(zip(Records._fields, results)))


def _nullify_invalid_values(table: DataFrame) -> DataFrame:
    return nullify_infinities(nullify_missing_codes(table))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each collision column: data type, null count, exact distinct count and summary statistics."""
    profile_df = profiling.profile_columns(
        _nullify_invalid_values(read_table(spark, folder, "collisions"))
    )
    return Workspace.scratch(spark)["reports/collision_profile"].publish(
        profile_df, "csv"
    )


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for all three tables."""
    records = (
        read_records(spark, folder)
        .map(repartition_if_few_splits)
        .map(nullify_missing_codes)
    )
    return profiling.union_table_results(
        records.map(profiling.sketch_columns)._asdict()
    )


def baseline_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mean, standard deviation and quartiles of each numeric collision column."""
    return profiling.describe_numeric_columns(
        _nullify_invalid_values(read_table(spark, folder, "collisions"))
    )


def baseline_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles for each numeric column in all three tables."""
    records = (
        read_records(spark, folder)
        .map(repartition_if_few_splits)
        .map(_nullify_invalid_values)
    )
    return profiling.union_table_results(
        records.map(profiling.sketch_quartiles)._asdict()
    )
