"""Score documents with a context-mixing language model trained on the whole corpus.

Spark counts the events in all training text (:mod:`kerbwatch.llm.context_mixing`) into a materialized table.
Short-context counts are broadcast. For long contexts, events are sharded by their context suffix (``tail``,
the three preceding bytes), so that each shard holds all counts for its long contexts. One mixer is trained
online per shard, and the mixers are averaged. Event costs in bits are computed with the same sharding: first
for all known events, of which the frequent ones are broadcast and the rest joined, and then for events not
seen in training. A smoothed word-unigram model is trained alongside as a baseline.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log,
    log10,
    octet_length,
    when,
)

from kerbwatch.llm.batches import (
    Batches,
    list_array,
    offsets_to_parent_indices,
    run_offsets,
    split_batches_by_bytes,
    rebatch_by_group,
)
from kerbwatch.llm.context_mixing import (
    END_OF_TEXT,
    MINIBATCH_EVENTS,
    TEXT_BITS,
    ContextCounts,
    Mixer,
    EventCostTable,
    ShortContextCounts,
    iter_event_blocks,
    count_short_contexts,
)
from kerbwatch.llm.corpus import explode_salts, select_texts
from kerbwatch.llm.hashing import mix64
from kerbwatch.llm.words import tokenize_on_whitespace
from kerbwatch.operators.joins import broadcast_if_small, shuffled
from kerbwatch.session import broadcast_with_code, register_pickle_by_value
from kerbwatch.staging import Staging

register_pickle_by_value(__name__)

# The bits of an event that hold its three-byte context suffix.
CONTEXT_SUFFIX_MASK = 0xFFFFFF00

# Events a task sorts at once, distinct events it buffers before flushing, and events per average shard.
SORT_EVENTS = 2**21
HELD_EVENTS = 2**21
SHARD_EVENTS = 2**18

# Broadcast limits: the number of most frequent events and words, and the word length. The rest are joined.
COMMON_EVENTS = 1_000_000
COMMON_WORDS = 400_000
COMMON_WORD_BYTES = 64
SLICE_BYTES = 3 * 2**20

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_bytes long, bits double, n_common long, common_logs double,"
    " rare_words array<string>, rare_events array<long>"
)

EventCounts = tuple[np.ndarray, np.ndarray]


def _count_distinct_events(blocks: list[np.ndarray]) -> EventCounts:
    """Return the sorted distinct events in ``blocks`` and their counts."""
    events = np.concatenate([np.empty(0, np.uint64), *blocks])
    events.sort()
    offsets = run_offsets(events)
    return events[offsets[:-1]], np.diff(offsets)


def _merge_event_counts(partial_counts: list[EventCounts]) -> EventCounts:
    events, counts = map(np.concatenate, zip(*partial_counts))
    order = events.argsort(kind="stable")
    events = events.take(order, mode="wrap")
    counts = counts.take(order, mode="wrap")
    last_indices = run_offsets(events)[1:] - 1
    return events[last_indices], np.diff(
        counts.cumsum(out=counts)[last_indices], prepend=0
    )


def _count_events(batches: Batches) -> Iterator[pa.RecordBatch]:
    merged, unmerged, pending_blocks = _count_distinct_events([]), [], []
    for batch in split_batches_by_bytes(batches):
        for block, _ in iter_event_blocks(tokenize_on_whitespace(batch["text"])):
            pending_blocks.append(block)
            if sum(map(len, pending_blocks)) >= SORT_EVENTS:
                unmerged, pending_blocks = [
                    *unmerged,
                    _count_distinct_events(pending_blocks),
                ], []
            # A merge scans all buffered counts, so defer it until enough new ones have accumulated.
            if sum(len(events) for events, _ in unmerged) >= HELD_EVENTS // 2:
                merged, unmerged = _merge_event_counts([merged, *unmerged]), []
            if len(merged[0]) >= HELD_EVENTS:
                yield pa.record_batch(
                    {"event": merged[0].view(np.int64), "n": merged[1]}
                )
                merged = _count_distinct_events([])
    events, counts = _merge_event_counts(
        [merged, *unmerged, _count_distinct_events(pending_blocks)]
    )
    yield pa.record_batch({"event": events.view(np.int64), "n": counts})


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, 4 * SLICE_BYTES):
        yield pa.record_batch(
            tokenize_on_whitespace(batch["text"]).values.value_counts().flatten(),
            ["word", "n"],
        )


def _fit_short_contexts(events: DataFrame) -> ShortContextCounts:
    """Aggregate counts by byte, the two preceding bytes, and whether those two start a word."""
    word_boundary = expr(
        f"if(shiftright(event, 8) & 255 IN (32, {END_OF_TEXT}), {END_OF_TEXT << 8}, 0)"
    )
    short_event = col("event").bitwiseAND(0xFFFFFF0000).bitwiseOR(word_boundary)
    distinct_events, counts = events.groupBy(short_event).sum("n").toArrow().columns
    return count_short_contexts(
        distinct_events.to_numpy().view(np.uint64), counts.to_numpy()
    )


def _shard_by_context(events: DataFrame, staging: Staging) -> DataFrame:
    """Partition rows of ``event``, ``n`` and ``wanted`` into shards that hold all counts for their long contexts.

    A skewed context suffix is salted across several shards by word context. The suffix's five-byte counts
    (at most 65,536 rows) are replicated to each of them and supply ``n_by_bytes`` in place of the event rows.
    """
    n_shards = events.count() // SHARD_EVENTS + 1
    events = events.withColumn("tail", col("event").bitwiseAND(CONTEXT_SUFFIX_MASK))
    salt_counts = events.groupBy("tail").agg(
        ceil(count("*") / SHARD_EVENTS).alias("parts")
    )
    skewed_suffixes = broadcast_if_small(
        staging.temporary(salt_counts.where("parts > 1"))
    )
    salted = events.join(skewed_suffixes, "tail", "left").selectExpr(
        "tail",
        f"shiftrightunsigned(event, {TEXT_BITS}) % ifnull(parts, 1) AS part",
        "event",
        "n",
        "if(parts IS NULL, n, 0) AS n_by_bytes",
        "wanted",
    )
    replicated = (
        events.join(skewed_suffixes, "tail")
        .groupBy(
            "tail", "parts", col("event").bitwiseAND(2**TEXT_BITS - 1).alias("event")
        )
        .agg(F.sum("n").alias("total"))
        .select("tail", explode_salts("parts"), "event", lit(0), "total", lit(False))
    )
    shard = expr(f"pmod(hash(tail) + part, {n_shards}) AS shard")
    sharded = salted.union(replicated).select(
        shard, "event", "n", "n_by_bytes", "wanted"
    )
    return sharded.repartition("shard").sortWithinPartitions("shard")


def _iter_shard_counts(
    short: Broadcast, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, ContextCounts]]:
    for batch in rebatch_by_group(batches, ["shard"]):
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy())):
            shard = batch.slice(start, end - start)
            events, n_by_bytes, n_by_word = (
                shard[name].to_numpy() for name in ("event", "n_by_bytes", "n")
            )
            yield shard, ContextCounts(
                events.view(np.uint64), n_by_bytes, n_by_word, short.value
            )


def _train_shards(short: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Train a mixer per shard and yield its weights, knot counts and a shard count of 1 as one sparse vector."""
    for shard, context_counts in _iter_shard_counts(short, batches):
        events = shard["event"].to_numpy().view(np.uint64)
        counts = shard["n"].to_numpy()
        if len(rows := np.flatnonzero(counts)):
            mixer = Mixer()
            rows = rows[mix64(events[rows]).argsort()]
            mixer.learn(rows, counts[rows], context_counts)
            vector = np.concatenate((mixer.weights, mixer.knots, [1]), axis=None)
            yield pa.record_batch(
                {"cell": np.flatnonzero(vector), "amount": vector[vector != 0]}
            )


def _compute_shard_costs(
    short: Broadcast, mixer: Mixer, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for shard, context_counts in _iter_shard_counts(short, batches):
        if len(rows := np.flatnonzero(shard["wanted"].to_numpy(zero_copy_only=False))):
            minibatches = np.array_split(rows, len(rows) // MINIBATCH_EVENTS + 1)
            costs = np.concatenate(
                [mixer.prices(minibatch, context_counts) for minibatch in minibatches]
            )
            yield shard.select(["event", "n"]).take(rows).append_column(
                "price", pa.array(costs.astype(np.float32))
            )


def _fit_mixer(shards: DataFrame, short: Broadcast) -> Mixer:
    mixer = Mixer()
    shard_params = shards.mapInArrow(
        partial(_train_shards, short), "cell long, amount double"
    )
    indices, sums = shard_params.groupBy("cell").sum("amount").toArrow().columns
    vector = np.bincount(
        indices.to_numpy(), sums.to_numpy(), mixer.weights.size + mixer.knots.size + 1
    )
    if n_shards := vector[-1]:
        mixer.weights.flat, mixer.knots.flat = (
            vector[: mixer.weights.size] / n_shards,
            vector[mixer.weights.size : -1],
        )
    return mixer


def _select_most_frequent(counts: DataFrame, row_budget: int) -> DataFrame:
    """Bucket rows by log frequency ``n`` and return the most frequent buckets that together fit in ``row_budget``."""
    bucket_col = -floor(log(1.2, "n"))
    max_bucket = -np.inf
    for bucket, size in sorted(counts.groupBy(bucket_col).count().collect()):
        if (row_budget := row_budget - size) >= 0:
            max_bucket = bucket
    return counts.where(bucket_col <= max_bucket)


def _collect_common_costs(known_costs: DataFrame) -> EventCostTable:
    common_costs = (
        _select_most_frequent(known_costs, COMMON_EVENTS)
        .toArrow()
        .sort_by([("n", "descending")])
    )
    return EventCostTable(
        common_costs["event"].to_numpy().view(np.uint64),
        common_costs["price"].to_numpy(),
    )


def _collect_common_words(vocabulary: DataFrame) -> pa.Table:
    return _select_most_frequent(
        vocabulary.where(octet_length("word") <= COMMON_WORD_BYTES), COMMON_WORDS
    ).toArrow()


def _lookup_word_indices(words: pa.Array, vocabulary: pa.ChunkedArray) -> np.ndarray:
    """Return each word's index in ``vocabulary``, whose entries are distinct, or -1 if it is missing.

    The vocabulary is probed against the much smaller set of input words, because its own hash table is slow to build.
    """
    encoded = words.dictionary_encode()
    indices = np.full(len(encoded.dictionary) + 1, -1, np.int32)
    indices[pc.index_in(vocabulary, encoded.dictionary).fill_null(-1).to_numpy()] = (
        np.arange(len(vocabulary))
    )
    return indices.take(encoded.indices.to_numpy(), mode="wrap")


def _score_texts(
    prices: Broadcast, common: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    log_counts = np.append(np.log10(common.value["n"].to_numpy() + 1), 0)
    for batch in split_batches_by_bytes(batches, SLICE_BYTES):
        words = tokenize_on_whitespace(batch["text"])
        bits = np.zeros(len(batch))
        n_bytes = np.zeros(len(batch), np.int64)
        rare_events, rare_event_rows = [], []
        for events, offsets in iter_event_blocks(words):
            costs = prices.value.of(events).astype(float)
            missing = np.flatnonzero(np.isnan(costs))
            rare_events.append(events[missing].view(np.int64))
            rare_event_rows.append(np.searchsorted(offsets, missing, "right") - 1)
            costs[missing] = 0
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            bits[nonempty_rows] += np.add.reduceat(costs, offsets[nonempty_rows])
            n_bytes += np.diff(offsets)
        event_offsets = np.searchsorted(
            np.concatenate(rare_event_rows), np.arange(len(batch) + 1)
        )
        word_ids = _lookup_word_indices(words.values, common.value["word"])
        rare_indices = np.flatnonzero(word_ids < 0)
        rare_offsets = np.searchsorted(rare_indices, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(words.offsets) + 1,
                "n_bytes": n_bytes,
                "bits": bits,
                "n_common": np.diff(words.offsets - rare_offsets),
                "common_logs": np.bincount(
                    offsets_to_parent_indices(words.offsets),
                    log_counts[word_ids],
                    len(batch),
                ).astype(float),
                "rare_words": list_array(words.values.take(rare_indices), rare_offsets),
                "rare_events": list_array(np.concatenate(rare_events), event_offsets),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: materialized ``events``, ``short`` context counts, ``mixer``, ``vocabulary`` and its totals."""

    events: DataFrame
    short: Broadcast
    mixer: Mixer
    vocabulary: DataFrame
    n_documents: int
    n_words: int
    n_distinct_words: int

    def prices(self, events: DataFrame, staging: Staging) -> DataFrame:
        """Return the cost in bits (``price``) of each distinct ``event`` in a materialized table.

        The result must be read while ``staging`` is open.
        """
        combined = self.events.withColumn("wanted", lit(False)).union(
            events.select("event", lit(0), lit(True))
        )
        return self._price_wanted(combined, staging).drop("n")

    def _price_wanted(self, events: DataFrame, staging: Staging) -> DataFrame:
        compute_costs = partial(_compute_shard_costs, self.short, self.mixer)
        return _shard_by_context(events, staging).mapInArrow(
            compute_costs, "event long, n long, price float"
        )

    def _rare_bits(
        self, scored: DataFrame, known_costs: DataFrame, staging: Staging
    ) -> DataFrame:
        """Sum the costs of each document's ``rare_events``, computing only those missing from ``known_costs``."""
        rare_events = scored.select("doc_id", explode("rare_events").alias("event"))
        looked_up = staging.temporary(
            rare_events.join(shuffled(known_costs), "event", "left")
            .groupBy("doc_id", when(isnull("price"), col("event")).alias("event"))
            .agg(F.sum("price").alias("bits"), count("*").alias("times"))
        )
        unseen_events = staging.temporary(looked_up.select("event").dropna().distinct())
        new_costs = looked_up.join(
            shuffled(staging.temporary(self.prices(unseen_events, staging))), "event"
        )
        costs = (
            looked_up.select("doc_id", "bits")
            .dropna()
            .union(new_costs.selectExpr("doc_id", "times * double(price)"))
        )
        return staging.temporary(
            costs.groupBy("doc_id").agg(F.sum("bits").alias("rare_bits"))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document's tokens: its ASCII-lowercased words, followed by one end-of-text token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the log10
        probabilities ``base_score`` (add-one word unigrams) and ``score`` (context mixing), and the
        latter as ``bits_per_byte``. A null text is treated as empty and has only the end-of-text token.
        Rows with a null id are dropped, duplicate ids are deduplicated by keeping the greatest text, and
        other columns are ignored. Empty input gives an empty result.
        """
        spark = docs.sparkSession
        n_end_tokens = int(self.n_documents > 0)
        common_words = spark.sparkContext.broadcast(
            _collect_common_words(self.vocabulary)
        )
        train_tokens = self.n_words + self.n_documents
        log_denominator = np.log10(
            train_tokens + self.n_distinct_words + n_end_tokens + 1
        )
        with Staging(spark) as staging:
            known_costs = staging.temporary(
                self._price_wanted(self.events.withColumn("wanted", lit(True)), staging)
            )
            common_costs = broadcast_with_code(
                spark, _collect_common_costs(known_costs)
            )
            scored = staging.temporary(
                select_texts(docs).mapInArrow(
                    partial(_score_texts, common_costs, common_words), SCORE_SCHEMA
                )
            )
            rare_bits = self._rare_bits(scored, known_costs, staging)
            rare_stats = (
                scored.select("doc_id", explode("rare_words").alias("word"))
                .join(shuffled(self.vocabulary), "word")
                .groupBy("doc_id")
                .agg(
                    count("*").alias("n_rare"),
                    F.sum(log10(col("n") + 1)).alias("rare_logs"),
                )
            )
            log_count_sum = expr("common_logs + ifnull(rare_logs, 0)") + float(
                np.log10(self.n_documents + 1)
            )
            bits = expr("bits + ifnull(rare_bits, 0)")
            joined = scored.join(shuffled(rare_stats), "doc_id", "left").join(
                shuffled(rare_bits), "doc_id", "left"
            )
            return staging.result(
                joined.select(
                    "doc_id",
                    "n_tokens",
                    (expr("n_common + ifnull(n_rare, 0)") + n_end_tokens).alias(
                        "n_known"
                    ),
                    lit(train_tokens).cast("long").alias("train_tokens"),
                    (log_count_sum - col("n_tokens") * float(log_denominator)).alias(
                        "base_score"
                    ),
                    (-bits * log10(lit(2))).alias("score"),
                    (bits / col("n_bytes")).alias("bits_per_byte"),
                )
            )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train on every token of every document, following the conventions of :meth:`LanguageModel.score`.

    The counts grow with the corpus and stay distributed. With no documents, every input bit costs one bit.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    total = F.sum("n").alias("n")
    with Staging(spark) as staging:
        events = staging.result(
            texts.mapInArrow(_count_events, "event long, n long")
            .groupBy("event")
            .agg(total)
        )
        short_counts = spark.sparkContext.broadcast(_fit_short_contexts(events))
        mixer = _fit_mixer(
            _shard_by_context(events.withColumn("wanted", lit(False)), staging),
            short_counts,
        )
        words = staging.result(
            texts.mapInArrow(_count_words, "word string, n long")
            .groupBy("word")
            .agg(total)
        )
    totals = words.selectExpr("ifnull(sum(n), 0)", "count(*)").first()
    return LanguageModel(events, short_counts, mixer, words, texts.count(), *totals)
