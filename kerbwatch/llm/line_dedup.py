"""Deduplicate blocks of lines across the corpus using content-defined chunking.

A rolling hash is computed over each document's line hashes, and a chunk ends at each local minimum.
Boundaries therefore depend only on nearby lines, so a shared block is split at the same positions
regardless of what precedes it. Short blocks and the edges of long ones end up in chunks with
neighbouring lines that differ. These are found by comparing every *run* of ``min_lines`` consecutive
lines not contained in a duplicate chunk, so the result does not depend on the chunk boundaries.
"""

import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    size,
    struct,
    when,
    xxhash64,
)

from kerbwatch.llm.batches import Batches, split_batches_by_bytes
from kerbwatch.llm.corpus import deduplicate_by_key, split_join_candidates, select_texts
from kerbwatch.llm.hashing import HASH_BASE
from kerbwatch.llm.spans import remove_spans
from kerbwatch.operators.joins import broadcast_if_small, shuffled
from kerbwatch.session import register_pickle_by_value
from kerbwatch.staging import Staging

register_pickle_by_value(__name__)

BLOCK_COLUMNS = ["doc_id", "start", "end", "content", "origin", "chunk", "is_chunk"]
BLOCK_SCHEMA = "doc_id long, start long, end long, content binary, origin long, chunk long, is_chunk boolean"


def _find_nonblank_lines(text: bytes) -> tuple[list[int], list[int]]:
    """Return the start and end offsets of non-blank lines, with the text length appended to the starts."""
    starts, ends, offset = [], [], 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            starts.append(offset)
            ends.append(offset + len(line))
        offset += len(line) + 1
    return [*starts, len(text)], ends


@dataclass(frozen=True)
class Chunking:
    """Split text into chunks of ``min_lines`` to ``max_lines`` lines, averaging about ``2 * min_lines - 1``.

    The rolling hash covers ``window`` lines. Blank lines are not counted and attach to the preceding line.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self):
        if self.window < 1 or self.min_lines < 2 or self.max_lines < 2 * self.min_lines:
            raise ValueError(
                "Chunking needs window >= 1, min_lines >= 2 and max_lines >= 2 * min_lines."
            )

    def boundaries(self, line_hashes: list[int]) -> list[int]:
        """Return the index of each chunk's first line, followed by the total line count."""
        rolling = []
        value = 0
        outgoing_factor = pow(HASH_BASE, self.window, 2**64)
        for incoming, outgoing in zip(line_hashes, [0] * self.window + line_hashes):
            value = (value + incoming - outgoing * outgoing_factor) * HASH_BASE % 2**64
            rolling.append(value)
        content_cuts, radius = [0], self.min_lines - 1
        for line in range(radius, len(rolling) - self.min_lines):
            if rolling[line] < min(
                rolling[line - radius : line] + rolling[line + 1 : line + 1 + radius]
            ):
                content_cuts.append(line + 1)
        # Split oversized segments afterwards, so that forced boundaries never shift content-defined ones.
        segments = pairwise([*content_cuts, len(rolling)])
        step = self.max_lines - radius
        return [
            *(
                cut
                for first, end in segments
                for cut in range(first, end - radius, step)
            ),
            len(rolling),
        ]

    def chunks(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield each chunk's byte range and content. The content omits the trailing newline and blank lines."""
        starts, ends = _find_nonblank_lines(text)
        if len(ends) >= self.min_lines:
            hashes = [zlib.crc32(text[start:end]) for start, end in zip(starts, ends)]
            for first, end in pairwise(self.boundaries(hashes)):
                yield starts[first], starts[end], text[starts[first] : ends[end - 1]]

    def runs(self, text: bytes) -> Iterator[tuple[int, int, bytes, int]]:
        """Yield the byte range and content (as in :meth:`chunks`) and *origin* of each ``min_lines``-line run.

        The origin is the start offset of the leftmost identical overlapping run, usually the run itself.
        """
        starts, ends = _find_nonblank_lines(text)
        recent = deque(maxlen=self.min_lines)
        for first, last in enumerate(range(self.min_lines - 1, len(ends))):
            recent.append(content := text[starts[first] : ends[last]])
            yield starts[first], starts[last + 1], content, starts[
                first + 1 - len(recent) + recent.index(content)
            ]

    def blocks(self, text: bytes) -> Iterator[tuple[int, int, bytes, int, int, bool]]:
        """Yield chunks and runs (see ``BLOCK_COLUMNS``); ``chunk`` is the enclosing chunk's start, or -1."""
        bounds = []
        for start, end, content in self.chunks(text):
            bounds.append(start)
            yield start, end, content, start, start, True
        bounds.append(len(text))
        for start, end, content, origin in self.runs(text):
            next_idx = bisect_right(bounds, start)
            yield start, end, content, origin, (
                bounds[next_idx - 1] if end <= bounds[next_idx] else -1
            ), False

    def list_blocks(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the chunks and runs of all documents in a partition."""
        for batch in split_batches_by_bytes(batches):
            texts = zip(
                batch["doc_id"].to_pylist(),
                batch["text"].cast(pa.large_binary()).to_pylist(),
            )
            rows = [
                (doc_id, *block)
                for doc_id, text in texts
                for block in self.blocks(text)
            ]
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), BLOCK_COLUMNS)


def _find_later_occurrences(blocks: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of blocks that occur entirely after an identical block."""
    keys = ["doc_id", "origin"]
    first_seen = (
        blocks.groupBy("digest", "content")
        .agg(F.min(struct(*keys)).alias("first"))
        .select("first.*")
    )
    return blocks.join(shuffled(first_seen), keys, "left_anti").select(
        "doc_id", "start", "end"
    )


def _find_duplicate_spans(texts: DataFrame, chunking: Chunking) -> DataFrame:
    """Materialize the spans (``doc_id``, ``start``, ``end``) covering every duplicate of an earlier block."""
    blocks = texts.mapInArrow(chunking.list_blocks, BLOCK_SCHEMA).withColumn(
        "digest", xxhash64("content")
    )
    keys = ["digest", "is_chunk"]
    with Staging(texts.sparkSession) as staging:
        # Joining against a materialized table lets Spark split partitions skewed by a frequent block.
        duplicate_keys = staging.temporary(
            blocks.groupBy(keys).count().where("count > 1").select(keys)
        )
        candidates = staging.temporary(
            blocks.join(broadcast_if_small(duplicate_keys), keys, "left_semi")
        )
        duplicate_chunks = staging.temporary(
            _find_later_occurrences(candidates.where("is_chunk"))
        )
        removed_chunks = broadcast_if_small(
            duplicate_chunks.select("doc_id", col("start").alias("chunk"))
        )
        runs = candidates.where("NOT is_chunk").join(
            removed_chunks, ["doc_id", "chunk"], "left_anti"
        )
        return staging.result(duplicate_chunks.union(_find_later_occurrences(runs)))


def remove_repeated_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove duplicate blocks of at least ``min_lines`` lines, keeping the first by ``doc_id``, then offset.

    Candidates are found by digest and confirmed by comparing bytes. A duplicate counts only if it
    starts after the first occurrence ends. Each block is removed along with its trailing newline.
    Single-line documents have no blocks and are never changed.

    Returns ``doc_id``, the remaining ``text``, the original ``n_bytes`` and the ``removed`` byte ranges
    for each document. Null text is treated as empty, rows with a null id are dropped, duplicate ids
    are deduplicated by keeping the maximum text, and other columns are ignored. Empty input gives an
    empty result.
    """
    texts = select_texts(docs)
    spans = _find_duplicate_spans(texts, chunking)
    candidates, unaffected = split_join_candidates(texts, spans)
    cleaned = remove_spans(candidates, spans).selectExpr(
        "doc_id", "string(kept) AS text", "n_bytes", "removed"
    )
    return cleaned.union(
        unaffected.select("doc_id", "text", octet_length("text"), array())
    )


def deduplicate_document_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Deduplicate text as in :func:`remove_repeated_chunks`, returning one row per id with all its columns.

    Documents that become blank are dropped; those that were already null or blank are kept unchanged.
    """
    unique_docs = deduplicate_by_key(docs)
    spans = _find_duplicate_spans(select_texts(unique_docs), chunking)
    candidates, unaffected = split_join_candidates(unique_docs, spans)
    # Pack the other columns into a struct alongside the text, so that only one shuffle is needed.
    packed = candidates.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        isnotnull("text").alias("has_text"),
        struct("*").withField("text", lit("")).alias("row"),
    )
    cleaned_text = when(col("has_text"), col("kept").cast("string"))
    cleaned = remove_spans(packed, spans).where(
        (size("removed") == 0) | cleaned_text.rlike(r"\S")
    )
    return (
        cleaned.select(col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
        .union(unaffected)
    )
