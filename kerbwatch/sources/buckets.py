"""Read and write bucketed Parquet directories, so that joins on the bucket column avoid a shuffle.

Spark keeps bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table while it is written or opened. Dropping the table leaves the files in place.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from kerbwatch.sources import files


def supports_bucketing(path: str) -> bool:
    """Return whether the path is free of characters that the catalog would treat as a glob pattern."""
    return files.escape_glob(path) == path


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"kerbwatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class Buckets(NamedTuple):
    """Bucket spec: the ``column`` to hash and the ``number`` of buckets."""

    column: str
    number: int

    @classmethod
    def as_shuffled(cls, spark: SparkSession, column: str) -> "Buckets":
        """Return a bucket spec matching the shuffle partitioning of a join on ``column``."""
        return cls(column, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed data to a new directory."""
        with _temporary_table_name(spark) as table_name:
            writer.bucketBy(self.number, self.column).saveAsTable(
                table_name, path=files.qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a bucketed directory written by :meth:`write`."""
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
                f" CLUSTERED BY (`{self.column}`) INTO {self.number:d} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)
