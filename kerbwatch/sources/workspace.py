"""Versioned storage for the tables, reports and models that jobs publish.

Versions are immutable. Each write goes to a new numbered subfolder of its output and is committed
with a completion marker, and readers only see committed versions. An interrupted job therefore
leaves the previous version readable, and a job can safely read the table that it replaces.

An append-only table lists its *parts* in the manifest of its latest version: the version folders
that hold its data, each with its row count and key range.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from kerbwatch.operators.joins import shuffled
from kerbwatch.session import materialize, new_scratch_path
from kerbwatch.sources import files
from kerbwatch.sources.buckets import Buckets, supports_bucketing
from kerbwatch.sources.readers import CSV_HEADER_OPTIONS

COMPLETION_MARKER = "_COMPLETE"
MANIFEST = "_table.json"
FORMATS = ("parquet", "csv")

# An append triggers compaction once MAX_SMALL_PARTS parts have fewer than SMALL_PART_ROWS rows each.
SMALL_PART_ROWS = 1_000_000
MAX_SMALL_PARTS = 16

# Standard CSV that preserves whitespace, line breaks, empty strings and microsecond precision.
CSV_DIALECT = CSV_HEADER_OPTIONS | {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class MissingOutputError(FileNotFoundError):
    """Raised when a required output has not been published by an upstream job."""


class Part(NamedTuple):
    """A version folder of an append-only table, with its row count and min/max of the first key column."""

    name: str
    rows: int
    low: int | str | None
    high: int | str | None


def get_version_name(folder: str) -> str:
    """Return the folder's base name, which identifies the version even if the workspace is moved."""
    return folder.rpartition("/")[2]


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2].partition("_")[0])


@dataclass(frozen=True)
class Output:
    """A named, versioned job output."""

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(map(_parse_version_number, self._complete()))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._complete())

    def latest(self) -> str:
        """Return the folder of the latest committed version."""
        for folder in self._complete():
            return folder
        raise MissingOutputError(f"Nothing has been published at {self.path}.")

    def manifest(self) -> dict:
        """Read the manifest of the latest version."""
        return files.read_json(self.spark, f"{self.latest()}/{MANIFEST}")

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new timestamped version folder and commit it if the block exits without error."""
        if version is None:
            version = next(map(_parse_version_number, self._complete()), 0) + 1
        suffix = f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/v{version:010d}_{suffix}"
        yield folder
        files.touch(self.spark, f"{folder}/{COMPLETION_MARKER}")

    def publish(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        version: int | None = None,
        buckets: Buckets | None = None,
        **metadata,
    ) -> DataFrame:
        """Write ``df`` as a new version, add ``metadata`` to its manifest, and return the written rows.

        The write is skipped if ``version`` is already committed, which makes batch replays idempotent.
        ``buckets`` only applies to Parquet.
        """
        if file_format not in FORMATS:
            raise ValueError(
                f"The output format must be one of {FORMATS}, not {file_format!r}."
            )
        folder = (
            None
            if version is None
            else next(self._complete(f"v{version:010d}_*"), None)
        )
        if folder is None:
            with self.new_version(version) as folder:
                options = (
                    CSV_DIALECT if file_format == "csv" else {"compression": "zstd"}
                )
                writer = df.write.format(file_format).options(**options)
                if (
                    buckets
                    and file_format == "parquet"
                    and supports_bucketing(files.qualify_path(self.spark, folder))
                ):
                    buckets.write(self.spark, writer, folder)
                    metadata["buckets"] = buckets
                else:
                    writer.save(folder)
                manifest = {
                    "format": file_format,
                    "schema": df.schema.jsonValue(),
                    **metadata,
                }
                files.write_json(self.spark, f"{folder}/{MANIFEST}", manifest)
        return self._load([folder])

    def publish_report(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as CSV. An empty report is only written if it supersedes an earlier version."""
        report = materialize(df)
        if report.isEmpty() and not self.exists():
            return report
        return self.publish(report, "csv")

    def append_new(self, df: DataFrame, key: list[str]) -> DataFrame:
        """Append the rows whose ``key`` is not already in the table, and return the full table.

        The first key column must be a non-null numeric or string column. It is used for data skipping:
        only parts whose key range overlaps that of the new rows are scanned for existing keys.
        """
        new_df, parts = materialize(df), self._parts()
        row_count, low, high = new_df.agg(
            count("*"), F.min(key[0]), F.max(key[0])
        ).first()
        if overlapping := [
            part
            for part in parts
            if row_count and part.rows and part.low <= high and low <= part.high
        ]:
            existing_keys = (
                self._load_parts(overlapping)
                .where(col(key[0]).between(low, high))
                .select(key)
            )
            new_df = materialize(
                new_df.join(shuffled(existing_keys), key, "left_anti").select(
                    df.columns
                )
            )
            row_count, low, high = new_df.agg(
                count("*"), F.min(key[0]), F.max(key[0])
            ).first()
        if row_count or not parts:
            self.publish(new_df, extent=(row_count, low, high), other_parts=parts)
        if sum(part.rows < SMALL_PART_ROWS for part in parts) >= MAX_SMALL_PARTS:
            self.compact()
        return self.read_all()

    def compact(self) -> None:
        """Compact the small parts of an append-only table into one; their old folders are no longer read."""
        parts = [part for part in self._parts() if part.rows]
        if small := [part for part in parts if part.rows < SMALL_PART_ROWS]:
            _, counts, lows, highs = zip(*small)
            large = [part for part in parts if part not in small]
            self.publish(
                self._load_parts(small),
                extent=(sum(counts), min(lows), max(highs)),
                other_parts=large,
            )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest version using ``schema``, which defaults to the schema it was written with."""
        return self._load([self.latest()], schema)

    def buckets(self) -> Buckets | None:
        """Return the bucket spec of the latest version, if any."""
        bucket_spec = self.manifest().get("buckets")
        return (
            Buckets(*bucket_spec)
            if bucket_spec and supports_bucketing(self.latest())
            else None
        )

    def read_bucketed(self) -> DataFrame:
        """Read the latest version. If it is bucketed, joins on the bucket column avoid shuffling it."""
        df, buckets = self.read(), self.buckets()
        return buckets.read(self.spark, df.schema, self.latest()) if buckets else df

    def read_all(self) -> DataFrame:
        """Read all parts of an append-only table."""
        return self._load_parts(self._parts()) if self.exists() else self.read()

    def _parts(self) -> list[Part]:
        for folder in self._complete():
            manifest = files.read_json(self.spark, f"{folder}/{MANIFEST}")
            return [
                Part(get_version_name(folder), *manifest["extent"]),
                *map(Part._make, manifest["other_parts"]),
            ]
        return []

    def _load_parts(self, parts: list[Part]) -> DataFrame:
        return self._load([f"{self.path}/{part.name}" for part in parts])

    def _complete(self, pattern: str = "v*") -> Iterator[str]:
        """Iterate over committed version folders, newest first, checking completion markers lazily."""
        folders = files.glob_paths(self.spark, self.path, pattern)
        return (
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/{COMPLETION_MARKER}")
        )

    def _load(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        manifest = files.read_json(self.spark, f"{folders[0]}/{MANIFEST}")
        reader = self.spark.read.schema(
            schema or StructType.fromJson(manifest["schema"])
        )
        if manifest["format"] == "csv":
            # Use a nullValue that matches no data, so an unquoted empty field is null and "" is an empty string.
            reader = reader.options(
                **CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
            )
        return reader.format(manifest["format"]).load(
            [*map(files.escape_glob, folders)]
        )


@dataclass(frozen=True)
class Workspace:
    """The root folder for outputs shared between jobs."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    def __getitem__(self, name: str) -> Output:
        return Output(self.spark, f"{self.root}/{name}")

    def first_of(self, *names: str) -> Output:
        """Return the first output in ``names`` that has been published."""
        for name in names:
            if self[name].exists():
                return self[name]
        raise MissingOutputError(
            f"{self.root} has no {' or '.join(names)}; run the job that publishes it first."
        )
