"""Test helpers for building small tables and comparing results."""

import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kerbwatch.operators.cleaning import clean
from kerbwatch.operators.features import build_feature_matrix
from kerbwatch.settings import (
    BoostingSettings,
    ForestSettings,
    LogisticSettings,
    SearchSettings,
    TrainingSettings,
)
from kerbwatch.sources.readers import read_records
from kerbwatch.sources.schemas import TABLE_SCHEMAS

NOON = datetime(2025, 1, 6, 12)

# Small model sizes for testing the jobs that use the models.
SMALL_MODEL_SETTINGS = TrainingSettings(
    folds=3,
    logistic=LogisticSettings(max_iterations=15),
    forest=ForestSettings(n_trees=12, max_depth=8),
    boosted=BoostingSettings(n_rounds=12, max_depth=4),
    search=SearchSettings(n_trials=4, rounds=(3, 6)),
)


def data_folder(scale: str) -> str:
    """Return the shared test data folder for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing fields with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every known table as Parquet (empty unless rows are given) and return the folder path."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read a Parquet table into a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def load_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the records in ``folder``, then build the feature matrix."""
    return build_feature_matrix(read_records(spark, folder).map(clean))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame into a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by ``key_cols``, asserting that keys are unique."""
    rows = collect_rows(df)
    by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(map(row.get, key_cols)): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values in row order."""
    return [row[name] for row in collect_rows(df)]


def run_sql(sql: str, folder: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            source = f"read_parquet('{folder}/{name}.parquet', can_have_nan = true)"
            connection.sql(f"CREATE VIEW {name} AS FROM {source}")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = repr([value for value in values if not isinstance(value, float)])
    return non_float_key, [value for value in values if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys(), row.keys() ^ expected_row.keys()
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_equal(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"
