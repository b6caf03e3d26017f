"""Batch and streaming readers for input tables stored as Parquet or CSV with a header row."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.sources import schemas

# Quotes are escaped only by doubling them.
CSV_HEADER_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


class Records(NamedTuple):
    """The collisions table and its one-to-many child tables, vehicles and casualties."""

    collisions: DataFrame
    vehicles: DataFrame
    casualties: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        """Return (table name, DataFrame) pairs."""
        return list(zip(self._fields, self))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Records":
        """Apply a transformation to each table."""
        return Records(*map(transform, self))


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the declared schema of ``table_name``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``folder``."""
    return read_parquet(spark, f"{folder}/{table_name}.parquet", table_name)


def read_records(spark: SparkSession, folder: str) -> Records:
    """Read the raw collisions, vehicles and casualties Parquet tables from ``folder``."""
    return Records(
        *(read_table(spark, folder, table_name) for table_name in Records._fields)
    )


def read_csv(
    spark: SparkSession, path: str, table_name: str, multiline: bool = False
) -> DataFrame:
    """Read ``table_name`` from CSV files with a header row, treating empty fields and ``NULL`` as null.

    Columns are matched to the declared schema by name, so they may be reordered or missing. Extra
    columns are read as strings. The read fails if a value cannot be parsed as its declared type.
    """
    reader = spark.read.options(
        **CSV_HEADER_OPTIONS, nullValue="NULL", multiLine=multiline, enforceSchema=False
    )
    declared_types = {
        field.name: field.dataType for field in schemas.TABLE_SCHEMAS[table_name]
    }
    header = reader.csv(path).columns or declared_types
    schema = schemas.build_schema(
        **{column: declared_types.get(column, schemas.TEXT) for column in header}
    )
    return reader.schema(schema).csv(path, mode="FAILFAST")


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory or glob using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
