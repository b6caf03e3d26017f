"""Detect benchmark contamination, even when an item's sentences are reordered or separated.

A *seed* is an n-gram of ``min_match`` words. A single scan checks each document's seeds against a
bounded-size Bloom filter of benchmark seeds and keeps only the words in seeds that pass; the rest
of the text is never shuffled. Documents and items are joined on seeds, and greedy string tiling
(:mod:`kerbwatch.llm.tiling`) measures how much of the item each document covers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    make_valid_utf8,
    row_number,
    sequence,
    shiftright,
    struct,
)

from kerbwatch.llm.batches import Batches, list_array, split_batches_by_bytes
from kerbwatch.llm.corpus import select_texts, exclude_documents
from kerbwatch.llm.hashing import PrefixHashes, mix64
from kerbwatch.llm.tiling import Tile, find_greedy_tiles
from kerbwatch.llm.words import tokenize_without_punctuation
from kerbwatch.operators.joins import shuffled
from kerbwatch.session import register_pickle_by_value
from kerbwatch.staging import Staging

register_pickle_by_value(__name__)

# 64-bit filter cells per seed, and the cap on the total. A fuller filter only adds false positives.
FILTER_CELLS_PER_SEED = 64
MOST_CELLS = 2**22

EXCERPT_SCHEMA = (
    "id long, n_words long, words array<string>, places array<long>,"
    " seeds array<struct<place: long, seed: long>>"
)
TILING_SCHEMA = (
    "doc_id long, item_id long, coverage double,"
    " tiles array<struct<item_start: long, text_start: long, length: long>>"
)


def _insert_gap_markers(
    words: list[str], places: list[int], gap: str
) -> tuple[list[str], list[int]]:
    """Return the words and their positions, with ``gap`` inserted wherever words were omitted."""
    tokens, positions = [], []
    for word, position in zip(words, places):
        if positions and position > positions[-1] + 1:
            tokens.append(gap)
            positions.append(position - 1)
        tokens.append(word)
        positions.append(position)
    return tokens, positions


@dataclass(frozen=True)
class MatchSettings:
    """Leak thresholds: tiles of at least ``min_match`` words must cover at least ``coverage`` of an item."""

    min_match: int = 4
    coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "Matches need at least one word, and the coverage must be in (0, 1]."
            )

    def list_excerpts(
        self, seed_filter: Broadcast | None, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        """Yield the seeds that pass the filter, with their words and positions. Skip texts that have none."""
        hasher = PrefixHashes()
        for batch in split_batches_by_bytes(batches):
            words, offsets = tokenize_without_punctuation(batch["text"])
            seeds = mix64(
                hasher.load(hasher.of_strings(words)).sliding(self.min_match)
            ).view(np.int64)
            if seed_filter is None:
                starts = np.arange(len(seeds))
            else:
                bitset = seed_filter.value
                starts = np.flatnonzero(
                    bitset[(seeds >> 6) & (len(bitset) - 1)] >> (seeds & 63) & 1
                )
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            starts = starts[starts + self.min_match <= offsets[row_indices + 1]]
            covered = np.unique(starts[:, None] + np.arange(self.min_match))
            seed_offsets = np.searchsorted(starts, offsets)
            word_offsets = np.searchsorted(covered, offsets)
            seed_positions = starts - offsets[:-1].repeat(np.diff(seed_offsets))
            seed_structs = pa.StructArray.from_arrays(
                [seed_positions, seeds[starts]], ["place", "seed"]
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_words": np.diff(offsets),
                    "words": list_array(words.take(covered), word_offsets),
                    "places": list_array(
                        covered - offsets[:-1].repeat(np.diff(word_offsets)),
                        word_offsets,
                    ),
                    "seeds": list_array(seed_structs, seed_offsets),
                }
            ).filter(np.diff(seed_offsets) > 0)

    def tile_pairs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the item coverage and tiles of each excerpt pair, with positions relative to the full texts."""
        tiles_type = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
        for batch in batches:
            tilings = []
            for item, doc in zip(batch["item"], batch["doc"]):
                item_words, item_positions = _insert_gap_markers(
                    **item.as_py(), gap=" "
                )
                text_words, text_positions = _insert_gap_markers(
                    **doc.as_py(), gap="\n"
                )
                tiles = find_greedy_tiles(item_words, text_words, self.min_match)
                tilings.append(
                    [
                        (item_positions[i], text_positions[j], size)
                        for i, j, size in tiles
                    ]
                )
            n_covered = np.array([sum(size for *_, size in tiles) for tiles in tilings])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "item_id": batch["item_id"],
                    "coverage": n_covered / batch["n_words"].to_numpy(),
                    "tiles": pa.array(tilings, tiles_type),
                }
            )


def _extract_excerpts(
    df: DataFrame, key: str, settings: MatchSettings, seed_filter: Broadcast | None
) -> DataFrame:
    texts = select_texts(df, key).select(
        col(key).alias("id"), make_valid_utf8("text").alias("text")
    )
    excerpts = texts.mapInArrow(
        partial(settings.list_excerpts, seed_filter), EXCERPT_SCHEMA
    )
    return excerpts.withColumnRenamed("id", key)


def _broadcast_seed_filter(items: DataFrame) -> Broadcast:
    seeds = items.select(inline("seeds"))
    bitset = np.zeros(
        min(MOST_CELLS, 1 << (FILTER_CELLS_PER_SEED * seeds.count()).bit_length()),
        np.int64,
    )
    cell = shiftright("seed", 6).bitwiseAND(len(bitset) - 1)
    indices, bits = (
        seeds.groupBy(cell)
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63)))"))
        .toArrow()
        .columns
    )
    bitset[indices.to_numpy()] = bits.to_numpy()
    return items.sparkSession.sparkContext.broadcast(bitset)


def _prune_frequent_seeds(
    items: DataFrame, hits: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Drop each item's most frequent seeds while their combined coverage stays below the threshold.

    Any leak must still share a remaining seed, and common phrases no longer cause a large join fan-out.
    """
    doc_freqs = hits.groupBy("seed").agg(count("*").alias("holders"))
    seeds = items.select("item_id", "n_words", inline("seeds")).join(
        shuffled(doc_freqs), "seed"
    )
    item_window = Window.partitionBy("item_id")
    word_window = Window.partitionBy("item_id", "word").orderBy(desc("holders"))
    cumulative_words = count_if("is_first").over(item_window.orderBy(desc("holders")))
    return (
        seeds.repartition("item_id")
        .withColumn(
            "word", explode(sequence("place", col("place") + settings.min_match - 1))
        )
        .withColumn("is_first", row_number().over(word_window) == 1)
        .withColumn("coverage", cumulative_words / col("n_words"))
        .where(col("coverage") >= settings.coverage)
        .select("item_id", "seed")
        .distinct()
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the ``doc_id``, ``item_id`` pairs that meet the ``coverage`` threshold, with word-level ``tiles``.

    Words are lowercased and compared without ASCII punctuation. Null texts and texts shorter than
    ``min_match`` words never match. In both inputs, rows with a null id are dropped, duplicate ids
    are deduplicated by keeping the maximum text, and other columns are ignored. The result is empty
    if either input is empty.
    """
    excerpt = struct("words", "places")
    with Staging(docs.sparkSession) as staging:
        items = staging.temporary(
            _extract_excerpts(benchmark, "item_id", settings, None)
        )
        candidates = staging.temporary(
            _extract_excerpts(docs, "doc_id", settings, _broadcast_seed_filter(items))
        )
        hits = candidates.select(
            "doc_id", explode(array_distinct("seeds.seed")).alias("seed")
        )
        probes = staging.temporary(_prune_frequent_seeds(items, hits, settings))
        pairs = (
            hits.join(shuffled(probes), "seed")
            .select("doc_id", "item_id")
            .distinct()
            .join(
                shuffled(items.select("item_id", "n_words", excerpt.alias("item"))),
                "item_id",
            )
            .join(shuffled(candidates.select("doc_id", excerpt.alias("doc"))), "doc_id")
        )
        tiled = pairs.mapInArrow(settings.tile_pairs, TILING_SCHEMA)
        return staging.result(tiled.where(col("coverage") >= settings.coverage))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the documents not flagged by :func:`find_leaks`, one row per id, with all their columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, settings))
