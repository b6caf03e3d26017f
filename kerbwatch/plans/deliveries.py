"""Ingest delivered CSV files, validating either individual lines or whole deliveries."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    when,
)

from kerbwatch.functions.severity import is_invalid_severity
from kerbwatch.operators.joins import left_join_skewed
from kerbwatch.operators.ordering import union_all
from kerbwatch.session import run_in_parallel, materialize
from kerbwatch.sources.csv_lines import (
    LINE_ID_COLUMNS,
    RECORD_KINDS,
    is_ok,
    parse_lines,
)
from kerbwatch.sources.schemas import KEY
from kerbwatch.sources.workspace import Workspace
from kerbwatch.staging import stage

log = logging.getLogger(__name__)

SEVERITY_COLUMNS = {"collision": "collision_severity", "casualty": "casualty_severity"}


def _get_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(is_ok()).select(*LINE_ID_COLUMNS, "record.*")


def ingest_lines(workspace: Workspace, lines: DataFrame, record_kind: str) -> DataFrame:
    """Publish the lines of one record kind as a typed table and quarantine malformed lines.

    Returns every data line with its status and, if that is 'ok', its parsed fields.
    """
    table = RECORD_KINDS[record_kind]
    parsed = stage(parse_lines(lines, record_kind))
    actions = [
        lambda: parsed.agg(count_if(is_ok()), count_if(~is_ok())).first(),
        lambda: workspace[f"ingested/{table}"].publish(_get_valid_records(parsed)),
        lambda: workspace[f"rejected/{table}"].publish(
            parsed.where(~is_ok()).drop("record")
        ),
    ]
    n_loaded, n_rejected = run_in_parallel(workspace.spark, actions)[0]
    log.info("%s lines: %d loaded, %d rejected", record_kind, n_loaded, n_rejected)
    return parsed.select(*LINE_ID_COLUMNS, "status", "record.*")


def _rejection_reasons() -> Column:
    conditions = {f"no {kind} rows": col(f"{kind}_rows") == 0 for kind in RECORD_KINDS}
    conditions["repeated collision keys"] = col("duplicate_keys") > 0
    conditions["severities off the scale"] = col("bad_severities") > 0
    return array_compact(
        array(*(when(condition, reason) for reason, condition in conditions.items()))
    )


def validate_deliveries(lines: DataFrame, parsed: dict[str, DataFrame]) -> DataFrame:
    """Return row counts, validation error counts and an ``accepted`` flag for each delivery."""

    def select_validation_columns(kind: str) -> DataFrame:
        severity = (
            col("record")[SEVERITY_COLUMNS[kind]]
            if kind in SEVERITY_COLUMNS
            else lit(None)
        )
        key = col("record")[KEY] if kind == "collision" else lit(None)
        return parsed[kind].select(
            "delivery_id",
            "status",
            lit(kind).alias("kind"),
            key.alias(KEY),
            severity.cast("int").alias("severity"),
        )

    # Union in the raw delivery IDs so that deliveries with no data lines are also validated.
    all_lines = union_all(map(select_validation_columns, parsed)).unionByName(
        lines.select("delivery_id"), allowMissingColumns=True
    )
    counts = all_lines.groupBy("delivery_id").agg(
        *(
            count_if(is_ok() & (col("kind") == kind)).alias(f"{kind}_rows")
            for kind in parsed
        ),
        count_if(~is_ok()).alias("rejected_lines"),
        (count(KEY) - count_distinct(KEY)).alias("duplicate_keys"),
        count_if(is_invalid_severity(col("severity"))).alias("bad_severities"),
    )
    return counts.withColumn("accepted", size(_rejection_reasons()) == 0)


def load_valid_deliveries(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Append records from valid deliveries, report rejection reasons and return the validation results.

    Records are keyed by delivery and line number, so reloading a delivery is idempotent.
    """
    spark = workspace.spark
    parse_actions = [partial(stage, parse_lines(lines, kind)) for kind in RECORD_KINDS]
    parsed = dict(zip(RECORD_KINDS, run_in_parallel(spark, parse_actions)))
    results = materialize(validate_deliveries(lines, parsed))

    def append_accepted(kind: str) -> None:
        validated = left_join_skewed(
            parsed[kind], results.select("delivery_id", "accepted"), ["delivery_id"]
        )
        table = workspace[f"admitted/{RECORD_KINDS[kind]}"]
        table.append_new(
            _get_valid_records(validated.where("accepted")), list(LINE_ID_COLUMNS)
        )

    rejected = results.where("NOT accepted").withColumn(
        "reasons", array_join(_rejection_reasons(), "; ")
    )
    publish_rejected = partial(
        workspace["reports/refused_deliveries"].publish_report, rejected
    )
    run_in_parallel(
        spark,
        [publish_rejected, *(partial(append_accepted, kind) for kind in RECORD_KINDS)],
    )
    return results
