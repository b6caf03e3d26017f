"""A table with one row per key, where an upsert reads and rewrites only the affected buckets.

Each version stores the changed buckets and a manifest mapping every bucket to its current version directory.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kerbwatch.operators.joins import broadcast_if_small
from kerbwatch.sources import files
from kerbwatch.sources.workspace import MANIFEST, Output, get_version_name

# Target bucket size and minimum bucket count for a new table.
ROWS_PER_BUCKET = 500_000
MIN_BUCKETS = 8


@dataclass(frozen=True)
class KeyedTable:
    """A table stored in ``output`` and hash-bucketed by ``key``."""

    output: Output
    key: str

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.output.exists()

    def create(self, df: DataFrame, expected_rows: int) -> None:
        """Publish a full snapshot, deriving the bucket count from ``expected_rows``."""
        n_buckets = max(MIN_BUCKETS, expected_rows // ROWS_PER_BUCKET)
        self._publish(
            df, {"schema": df.schema.jsonValue(), "homes": [None] * n_buckets}
        )

    def read(self) -> DataFrame:
        """Read all current rows."""
        manifest = self.output.manifest()
        return self._read(manifest, range(len(manifest["homes"])))

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows from only the buckets that the given keys hash to."""
        manifest = self.output.manifest()
        return self._read(
            manifest, keys_df.agg(collect_set(self._bucket(manifest))).first()[0]
        )

    def replace(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must be materialized and have one row per key."""
        if not updates_df.isEmpty():
            existing_df = self.read_near(updates_df)
            unchanged_df = existing_df.join(
                broadcast_if_small(updates_df.select(self.key)), self.key, "left_anti"
            )
            self._publish(
                unchanged_df.unionByName(updates_df.select(existing_df.columns)),
                self.output.manifest(),
            )

    def _bucket(self, manifest: dict) -> Column:
        return pmod(xxhash64(self.key), lit(len(manifest["homes"])))

    def _read(self, manifest: dict, buckets: Collection[int]) -> DataFrame:
        versions = manifest["homes"]
        reader = self.output.spark.read.schema(StructType.fromJson(manifest["schema"]))
        paths = [
            f"{self.output.path}/{versions[bucket]}/bucket={bucket}"
            for bucket in buckets
            if versions[bucket]
        ]
        return reader.parquet(*map(files.escape_glob, paths))

    def _publish(self, df: DataFrame, manifest: dict) -> None:
        spark = self.output.spark
        with self.output.new_version() as version_dir:
            bucketed_df = df.withColumn("bucket", self._bucket(manifest))
            bucketed_df.hint("rebalance", "bucket").write.parquet(
                version_dir, partitionBy="bucket"
            )
            for bucket_path in files.glob_paths(spark, version_dir, "bucket=*"):
                manifest["homes"][int(bucket_path.rpartition("=")[2])] = (
                    get_version_name(version_dir)
                )
            files.write_json(spark, f"{version_dir}/{MANIFEST}", manifest)
