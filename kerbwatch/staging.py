"""Stage intermediate tables as Parquet in the shared scratch folder.

Unlike a checkpoint, a staged table is compressed and supports column pruning. Like a checkpoint, it
survives executor loss.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.session import new_scratch_path
from kerbwatch.sources import files

PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}

# Makes Spark delete shuffle files when a query ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a new scratch folder and return the staged table."""
    return _write_and_read(df, new_scratch_path(df.sparkSession))


class Staging:
    """Stage a job's steps so that peak disk usage depends on the largest step, not the sum of all steps.

    Each step's shuffle files are deleted as soon as its table is written. Tables from :meth:`temporary`
    are deleted when the ``with`` block exits; tables from :meth:`result` are kept.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc_info) -> None:
        while self._made:
            files.remove_tree(self.spark, self._made.pop())

    def temporary(self, df: DataFrame) -> DataFrame:
        """Stage a temporary table that can only be read inside the ``with`` block."""
        self._made.append(new_scratch_path(self.spark))
        return self._store(df, self._made[-1])

    def result(self, df: DataFrame) -> DataFrame:
        """Stage a job result that remains available after the ``with`` block exits."""
        return self._store(df, new_scratch_path(self.spark))

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        previous_setting = self.spark.conf.get(SHUFFLE_CLEANUP_KEY)
        self.spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            return _write_and_read(df, path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
