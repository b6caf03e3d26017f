"""Deduplicate long byte substrings across a corpus with a distributed suffix sort.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash
of its byte n-grams, so equal windows share an anchor, and adjacent windows usually do. A run of
windows with the same anchor is a *segment*. Spark counts anchors without shuffling any text, then
sends only segments with recurring anchors to the task that sorts their suffixes. A window is a
duplicate if it equals its predecessor in the stable sort order.

To handle skew, frequent anchors are salted into several parts. The first occurrences from each part
are then compared in a second sort, where each window is its own anchor and so occurs at most once
per part.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, struct, when

from kerbwatch.llm.batches import (
    Batches,
    byte_view,
    group_offsets,
    list_view,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    split_batches_by_bytes,
    rebatch_by_group,
)
from kerbwatch.llm.corpus import compute_task_size, salt_for_key, select_texts
from kerbwatch.llm.hashing import BLOCK, PrefixHashes
from kerbwatch.llm.spans import remove_spans, attach_spans
from kerbwatch.llm.suffix_sort import SuffixSorter
from kerbwatch.operators.joins import shuffled
from kerbwatch.session import register_pickle_by_value
from kerbwatch.staging import Staging

register_pickle_by_value(__name__)

# An anchor is salted once its segment count exceeds the target task size, clamped to these bounds.
PART_SEGMENTS = (2**11, 2**15)
UNSPLIT = -1

BUCKET_KEY = ("anchor", "part")
ANCHOR_SCHEMA = "anchor long, doc_id long, start long, end long, weight long"
SEGMENT_SCHEMA = "anchor long, part int, doc_id long, start long, text binary"

# Confirmed duplicates have null text. Spans with text were first in their part and need the second sort.
DUPLICATE_SPAN_SCHEMA = "doc_id long, start long, end long, text binary"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _fetch_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        data, offsets = byte_view(batch["text"])
        spans, span_offsets = list_view(batch["spans"])
        doc_indices = offsets_to_parent_indices(span_offsets)
        starts, ends = (
            spans.field(bound).to_numpy() + offsets[doc_indices]
            for bound in ("start", "end")
        )
        yield pa.record_batch(
            {
                "anchor": spans.field("anchor"),
                "part": spans.field("part"),
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": spans.field("start"),
                "text": _extract_substrings(data, starts, ends),
            }
        )


def _find_repeats_by_key(
    sorter: SuffixSorter, starts: np.ndarray, depths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return a mask of suffixes that duplicate an earlier one. Equal suffixes must have equal keys."""
    order = np.argsort(keys, kind="stable")
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = sorter.repeats(
        starts[order], depths[order], run_offsets(keys[order])
    )
    return is_duplicate


@dataclass(frozen=True)
class WindowMatcher:
    """Executor-side steps for matching windows of ``size`` bytes with anchors of ``anchor_size`` bytes."""

    size: int
    anchor_size: int

    def list_segments(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each segment's anchor, byte range and weight: 1, or more if the anchor recurs within it."""
        hashes = PrefixHashes()
        ngrams_per_window = self.size - self.anchor_size + 1
        for batch in split_batches_by_bytes(batches):
            data, offsets = byte_view(batch["text"])
            doc_bounds = np.concatenate((offsets, offsets - self.size + 1))
            for base in range(0, len(data) - self.size + 1, BLOCK):
                ngram_hashes = hashes.load(
                    data[base : base + BLOCK + self.size - 1]
                ).sliding(self.anchor_size)
                anchors = _sliding_min(ngram_hashes, ngrams_per_window)
                is_boundary = np.concatenate(
                    ([True], anchors[1:] != anchors[:-1], [True])
                )
                is_boundary[
                    doc_bounds[
                        (doc_bounds >= base) & (doc_bounds < base + len(anchors))
                    ]
                    - base
                ] = True
                segment_bounds = np.flatnonzero(is_boundary)
                weights = -(-np.diff(segment_bounds) // ngrams_per_window)
                repeat_positions = np.flatnonzero(
                    (ngram_hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
                )
                weights[
                    np.searchsorted(segment_bounds, repeat_positions, "right") - 1
                ] += 1
                starts = base + segment_bounds[:-1]
                ends = base + segment_bounds[1:] + self.size - 1
                doc_indices = np.searchsorted(offsets, starts, "right") - 1
                yield pa.record_batch(
                    {
                        "anchor": anchors[segment_bounds[:-1]].view(np.int64),
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "start": starts - offsets[doc_indices],
                        "end": ends - offsets[doc_indices],
                        "weight": weights,
                    }
                ).filter(ends <= offsets[doc_indices + 1])

    def split_segments(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Explode segments into one segment per window, using the full window hash as the anchor."""
        hashes = PrefixHashes()
        for batch in split_batches_by_bytes(batches, BLOCK):
            data, offsets = byte_view(batch["text"])
            segment_indices, starts = self._windows_of(offsets, np.arange(len(batch)))
            yield pa.record_batch(
                {
                    "anchor": hashes.load(data)
                    .sliding(self.size)[starts]
                    .view(np.int64),
                    "part": np.full(len(starts), UNSPLIT, np.int32),
                    "doc_id": batch["doc_id"].take(segment_indices),
                    "start": batch["start"].to_numpy()[segment_indices]
                    + starts
                    - offsets[segment_indices],
                    "text": _extract_substrings(data, starts, starts + self.size),
                }
            )

    def sort_segments(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield duplicate and unresolved spans. Input must be grouped by bucket, each in corpus order."""
        hashes = PrefixHashes()
        for batch in rebatch_by_group(split_batches_by_bytes(batches), BUCKET_KEY):
            yield from self._findings(batch, hashes)

    def _windows_of(
        self, offsets: np.ndarray, segment_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(offsets)[segment_indices] - self.size + 1
        return np.repeat(segment_indices, counts), concat_ranges(
            offsets[segment_indices], counts
        )

    def _findings(
        self, batch: pa.RecordBatch, hashes: PrefixHashes
    ) -> Iterator[pa.RecordBatch]:
        data, offsets = byte_view(batch["text"])
        lengths = np.diff(offsets)
        buckets = offsets_to_parent_indices(group_offsets(batch, BUCKET_KEY))
        sorter = SuffixSorter(data, hashes.load(data))
        is_salted = batch["part"].to_numpy() != UNSPLIT
        shifts = batch["start"].to_numpy() - offsets[:-1]

        def build_span_batch(
            segment_indices: np.ndarray,
            starts: np.ndarray,
            ends: np.ndarray,
            is_confirmed: bool,
        ):
            text = (
                pa.nulls(len(segment_indices), pa.binary())
                if is_confirmed
                else _extract_substrings(data, starts, ends)
            )
            doc_ids = batch["doc_id"].take(segment_indices)
            shift = shifts[segment_indices]
            return pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts + shift,
                    "end": ends + shift,
                    "text": text,
                }
            )

        # If an entire segment is a duplicate, so are all its windows, and they need no separate check.
        is_dup_segment = _find_repeats_by_key(
            sorter, offsets[:-1], lengths, buckets * len(data) + lengths
        )
        yield build_span_batch(
            np.flatnonzero(is_dup_segment),
            offsets[:-1][is_dup_segment],
            offsets[1:][is_dup_segment],
            True,
        )

        ngram_hashes = hashes.sliding(self.anchor_size).view(np.int64)
        anchor_positions = np.flatnonzero(
            ngram_hashes
            == np.repeat(batch["anchor"].to_numpy(), lengths)[: len(ngram_hashes)]
        )
        anchor_counts = np.bincount(
            buckets,
            np.diff(np.searchsorted(anchor_positions, offsets)) * ~is_dup_segment,
        )
        segment_indices, starts = self._windows_of(
            offsets,
            np.flatnonzero(
                ~is_dup_segment & ((anchor_counts[buckets] > 1) | is_salted)
            ),
        )
        # Equal windows have their anchor at the same relative offset.
        keys = (
            buckets[segment_indices] * self.size
            + anchor_positions[np.searchsorted(anchor_positions, starts)]
            - starts
        )
        is_dup_window = _find_repeats_by_key(
            sorter, starts, np.broadcast_to(self.size, len(starts)), keys
        )

        run_bounds = run_offsets(segment_indices, is_dup_window)
        first_windows = run_bounds[:-1]
        last_windows = run_bounds[1:] - 1
        is_unresolved = (
            ~is_dup_window[first_windows] & is_salted[segment_indices[first_windows]]
        )
        for mask, is_confirmed in (
            (is_dup_window[first_windows], True),
            (is_unresolved, False),
        ):
            first = first_windows[mask]
            last = last_windows[mask]
            yield build_span_batch(
                segment_indices[first],
                starts[first],
                starts[last] + self.size,
                is_confirmed,
            )


def _sort_buckets(segments: DataFrame, matcher: WindowMatcher) -> DataFrame:
    sorted_segments = segments.repartition(*BUCKET_KEY).sortWithinPartitions(
        *BUCKET_KEY, "doc_id", "start"
    )
    return sorted_segments.mapInArrow(matcher.sort_segments, DUPLICATE_SPAN_SCHEMA)


def _find_candidate_segments(
    texts: DataFrame, matcher: WindowMatcher, staging: Staging
) -> DataFrame:
    """Return the bucket key and location of every segment whose anchor occurs more than once."""
    segments = texts.mapInArrow(matcher.list_segments, ANCHOR_SCHEMA)
    recurring_anchors = staging.temporary(
        segments.groupBy("anchor")
        .agg(F.sum("weight").alias("total"))
        .where("total > 1")
    )
    task_size = compute_task_size(
        texts.sparkSession,
        recurring_anchors.agg(F.sum("total")).first()[0] or 0,
        *PART_SEGMENTS,
    )
    part_counts = recurring_anchors.select(
        "anchor", ceil(col("total") / task_size).alias("parts")
    )
    salt = when(col("parts") > 1, salt_for_key("place", "parts")).otherwise(UNSPLIT)
    return staging.temporary(
        segments.join(shuffled(part_counts), "anchor")
        .withColumn("place", struct("doc_id", "start"))
        .select("anchor", salt.alias("part"), "doc_id", "start", "end")
    )


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document.
    Substrings may overlap, never cross document boundaries, and are matched against the original input.
    The result is exact: hashes only partition and sort the suffixes, and matches are verified bytewise.

    Returns one row per document with ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges and the
    ``kept`` bytes, which may begin or end inside a multibyte character. Null text is treated as empty,
    rows with a null id are dropped, duplicate ids are reduced to their maximum text, and other columns
    are ignored. Empty input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    texts = select_texts(docs)
    matcher = WindowMatcher(min_bytes, max(1, min_bytes // 3))
    with Staging(docs.sparkSession) as staging:
        candidates = attach_spans(
            texts, _find_candidate_segments(texts, matcher, staging), "inner"
        )
        spans = staging.result(
            _sort_buckets(
                candidates.mapInArrow(_fetch_segments, SEGMENT_SCHEMA), matcher
            )
        )
        duplicates, unresolved = spans.where("text IS NULL"), spans.where(
            "text IS NOT NULL"
        )
        if not unresolved.isEmpty():
            windows = unresolved.mapInArrow(matcher.split_segments, SEGMENT_SCHEMA)
            duplicates = duplicates.union(
                staging.result(
                    _sort_buckets(windows, WindowMatcher(min_bytes, min_bytes))
                )
            )
    return remove_spans(texts, duplicates)
