"""Binned training data for the tree learners: one byte per feature, stored in NumPy blocks.

Both learners make many short passes in which tasks compute histograms over their own blocks and Spark
aggregates them. The passes run on an RDD of blocks, as MLlib's do, because planning a DataFrame
query for each would take as long as the pass itself.
"""

import copy
import math
import operator
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kerbwatch.functions.severity import N_CLASSES
from kerbwatch.models.inputs import INPUTS_COLUMN
from kerbwatch.operators.profiling import compute_value_ranks
from kerbwatch.operators.sampling import random_sort_key
from kerbwatch.session import materialize, register_pickle_by_value
from kerbwatch.settings import MAX_BINS

register_pickle_by_value(__name__)

NO_FOLD = 255
BLOCK_ROWS = 100_000
# Minimum rows per joint bin in a block; with fewer, its histograms would be mostly empty.
ROWS_PER_JOINT_BIN = 200

# Minimum rows that justify a separate task, and maximum rows that one task should scan.
MIN_ROWS_PER_TASK = 10_000
MAX_TASK_ROWS = 1_000_000

# Maximum number of split bitsets that a task caches per block.
KEPT_CUTS = 1024

# Maximum number of partial sums combined by one reducer or by the driver.
FAN_IN = 16

BLOCK_SCHEMA = "bins binary, labels binary, folds binary, draws binary, shard int"


class Block(NamedTuple):
    """A batch of rows: ``bins`` has shape (features, rows), and ``draws`` holds one random number per row."""

    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    draws: np.ndarray

    def take(self, indices: np.ndarray) -> "Block":
        """Return a block with the rows at the given indices."""
        return self._make(array.take(indices, axis=-1) for array in self)

    def uniforms(self, salts: np.ndarray) -> np.ndarray:
        """Return a 32-bit random number for each odd salt and row, deterministic across task retries."""
        return np.multiply.outer(salts, self.draws)


class RowBitsets:
    """Bitsets over the rows of ``bins``, one bit per row. Trees that make the same split share its bitset."""

    def __init__(self, bins: np.ndarray):
        self._bins = bins
        self._above = {}
        self.n_rows = bins.shape[1]
        self.everything = np.packbits(np.ones(self.n_rows, bool))

    def above(self, feature: int, threshold: int) -> np.ndarray:
        """Return the bitset of rows whose bin for the feature exceeds the threshold."""
        if (bitset := self._above.get((feature, threshold))) is None:
            bitset = self._cut(self._bins[feature], threshold)
            if len(self._above) < KEPT_CUTS:
                self._above[feature, threshold] = bitset
        return bitset

    def _cut(self, bins: np.ndarray, threshold: int) -> np.ndarray:
        return np.packbits(bins > threshold)

    def numbered(self, bitsets: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the bitset containing each row, or 0 if none; bitsets must be disjoint."""
        set_ids = np.zeros(self.n_rows, np.min_scalar_type(len(bitsets)))
        n_bits = len(bitsets).bit_length()
        for has_bit in (
            np.arange(1, len(bitsets) + 1) >> np.arange(n_bits)[::-1, None] & 1 > 0
        ):
            set_ids += set_ids
            set_ids |= np.unpackbits(
                np.bitwise_or.reduce(bitsets[has_bit]), count=self.n_rows
            )
        return set_ids


class DigitSets(RowBitsets):
    """A bit-sliced index: stores each feature as bit planes, which are smaller and faster to split than bins."""

    def __init__(self, bins: np.ndarray):
        super().__init__(bins)
        bit_masks = 1 << np.arange(8, dtype=np.uint8)[:, None]
        self._bins = [
            np.packbits(column & bit_masks[: int(column.max()).bit_length()], axis=1)
            for column in bins
        ]

    def _cut(self, bit_planes: np.ndarray, threshold: int) -> np.ndarray:
        bitset = np.zeros(len(self.everything), np.uint8)
        if threshold < 2 ** len(bit_planes):
            for bit, plane in enumerate(bit_planes):
                (np.bitwise_and if threshold >> bit & 1 else np.bitwise_or)(
                    bitset, plane, bitset
                )
        return bitset

    def without(self, rows: slice) -> "DigitSets":
        """Return a copy excluding the given rows; both slice bounds must be multiples of 8."""
        subset = copy.copy(self)
        byte_slice = slice(rows.start // 8, rows.stop // 8)
        subset._bins, subset._above = [
            np.delete(bit_planes, byte_slice, axis=1) for bit_planes in self._bins
        ], {}
        subset.everything, subset.n_rows = np.delete(
            self.everything, byte_slice
        ), self.n_rows - (rows.stop - rows.start)
        return subset


def generate_odd_salts(seed: int, count: int) -> np.ndarray:
    """Generate salts for :meth:`Block.uniforms`; a larger ``count`` extends the same sequence."""
    return np.random.default_rng(seed).integers(
        2**32, size=count, dtype=np.uint32
    ) | np.uint32(1)


def bin_inputs(inputs: pa.Array, edges: list[list[float]]) -> np.ndarray:
    """Return bin indices of shape (features, rows); a value equal to an edge goes to the lower bin."""
    values = (
        inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), len(edges))
    )
    bins = np.empty(values.T.shape, np.uint8)
    for feature_edges, column, feature_bins in zip(edges, values.T, bins):
        # With so few edges, comparing against all of them is faster than a binary search.
        at_or_below = column.copy() <= np.array(feature_edges, float)[:, None]
        feature_bins[:] = len(feature_edges) - at_or_below.view(np.uint8).sum(
            axis=0, dtype=np.uint8
        )
    return bins


class FeatureBundles:
    """Low-cardinality features grouped into one-byte bundles of at most ``limit`` joint bins each.

    ``members`` holds, for each bundle and each of its features, a lookup from joint bin to feature bin.
    """

    def __init__(self, edges: list[list[float]], limit: int):
        self._sizes = sizes = [len(feature_edges) + 1 for feature_edges in edges]
        groups: list[dict[int, int]] = []
        for feature in sorted(
            np.flatnonzero(np.array(sizes) > 1).tolist(),
            key=lambda feature: -sizes[feature],
        ):
            candidates = (
                group
                for group in groups
                if math.prod(group.values()) * sizes[feature] <= limit
            )
            if (group := next(candidates, None)) is None:
                groups.append(group := {})
            group[feature] = sizes[feature]
        self.members = [
            dict(
                zip(group, np.indices(group.values(), np.uint8).reshape(len(group), -1))
            )
            for group in groups
        ]

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Encode feature bins as joint bins of shape (bundles, rows)."""
        joint_bins = bins[[next(iter(members)) for members in self.members]]
        for codes, (_, *others) in zip(joint_bins, self.members):
            for feature in others:
                codes *= self._sizes[feature]
                codes += bins[feature]
        return joint_bins

    def unpack(self, joint_bins: np.ndarray) -> np.ndarray:
        """Decode joint bins into feature bins; the inverse of :meth:`pack`."""
        bins = np.zeros((len(self._sizes), joint_bins.shape[1]), np.uint8)
        for codes, (first, *others) in zip(joint_bins, self.members):
            for feature in reversed(others):
                quotient = codes // self._sizes[feature]
                bins[feature], codes = codes - quotient * self._sizes[feature], quotient
            bins[first] = codes
        return bins


def pack_block(block: Block) -> tuple[Block, list[dict[int, np.ndarray]]]:
    """Return the block encoded as joint bins, and the members of each bundle as in :class:`FeatureBundles`.

    Only observed bin combinations are encoded, so correlated features share a byte.
    """
    limit = min(256, len(block.labels) // ROWS_PER_JOINT_BIN)
    bundles = []
    sizes = block.bins.max(axis=1).astype(np.intp) + 1
    for feature in np.argsort(-sizes, kind="stable").tolist():
        size, candidates = int(sizes[feature]), []
        for index, (codes, members) in enumerate([*bundles, (np.uint8(0), {})]):
            pairs = codes * np.uint16(size) + block.bins[feature]
            observed = np.flatnonzero(np.bincount(pairs))
            if len(observed) <= limit or not members:
                candidates.append(
                    (
                        len(observed) / (observed[-1] // size + 1),
                        index,
                        pairs,
                        observed,
                        members,
                    )
                )
        _, index, pairs, observed, members = min(candidates)
        pair_to_code = np.zeros(observed[-1] + 1, np.uint8)
        pair_to_code[observed] = range(len(observed))
        members = {member: bins[observed // size] for member, bins in members.items()}
        bundles[index : index + 1] = [
            (
                pair_to_code.take(pairs),
                members | {feature: (observed % size).astype(np.uint8)},
            )
        ]
    return block._replace(bins=np.array([codes for codes, _ in bundles])), [
        members for _, members in bundles
    ]


def unpack_block(packed: Block, bundles: list[dict[int, np.ndarray]]) -> Block:
    """Restore a block's feature bins; the inverse of :func:`pack_block`."""
    bins = np.empty((sum(map(len, bundles)), len(packed.labels)), np.uint8)
    for codes, members in zip(map(bytearray, packed.bins), bundles):
        for feature, bin_lookup in members.items():
            bins[feature] = np.frombuffer(
                codes.translate(bin_lookup.tobytes().ljust(256)), np.uint8
            )
    return packed._replace(bins=bins)


def _compute_bin_edges(
    df: DataFrame, n_features: int, max_bins: int
) -> list[list[float]]:
    """Compute exact equal-frequency bin edges; low-cardinality features get one bin per distinct value."""
    crosses_quantile = f"n_so_far * {max_bins:d} DIV n_total > (n_so_far - n) * {max_bins:d} DIV n_total"
    is_edge = expr(f"distinct_total <= {max_bins:d} OR {crosses_quantile}")
    edges_df = (
        compute_value_ranks(df, col(INPUTS_COLUMN), is_edge)
        .where(is_edge)
        .where("n_so_far < n_total")
    )
    edges = [[] for _ in range(n_features)]
    for feature, value in sorted(edges_df.select("place", "value").collect()):
        edges[feature].append(value)
    return edges


def _bin_batch(batch: pa.RecordBatch, edges: list[list[float]]) -> Block:
    labels, folds = (
        batch[name].to_numpy().astype(np.uint8) for name in ("label", "fold")
    )
    return Block(
        bin_inputs(batch[INPUTS_COLUMN], edges),
        labels,
        folds,
        batch["draw"].to_numpy().astype(np.uint32),
    )


def _deserialize_block(row) -> Block:
    bins, labels, folds = (np.frombuffer(buffer, np.uint8) for buffer in row[:3])
    return Block(
        bins.reshape(-1, len(labels)), labels, folds, np.frombuffer(row[3], np.uint32)
    )


def coalesce_blocks(blocks: Iterable[Block], size: int = BLOCK_ROWS) -> Iterator[Block]:
    """Concatenate small blocks into blocks of at least ``size`` rows; the last may be smaller."""
    pending = []
    for block in blocks:
        pending.append(block)
        if sum(len(pending_block.labels) for pending_block in pending) >= size:
            yield Block(*map(np.hstack, zip(*pending)))
            pending = []
    if pending:
        yield Block(*map(np.hstack, zip(*pending)))


class BinnedRows:
    """Materialized rows of key, ``label``, ``inputs`` and optionally ``fold``, binned and evenly partitioned."""

    def __init__(
        self, df: DataFrame, n_features: int, seed: int, max_bins: int = MAX_BINS
    ):
        if not 2 <= max_bins <= 256:
            raise ValueError("An input must be allowed from 2 to 256 bins.")
        self.spark, self.seed = df.sparkSession, seed
        if "fold" not in df.columns:
            df = df.withColumn("fold", lit(0))
        self._counts = df.groupBy("fold", "label").count().collect()
        self.size = sum(count for _, _, count in self._counts)
        self.edges = edges = _compute_bin_edges(df, n_features, max_bins)
        n_shards = self.shards()

        def bin_and_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in coalesce_blocks(_bin_batch(batch, edges) for batch in batches):
                row_shards = block.draws % n_shards
                order = row_shards.argsort(kind="stable")
                shard_ids, starts = np.unique(row_shards[order], return_index=True)
                chunks = [
                    block.take(indices) for indices in np.split(order, starts[1:])
                ]
                columns = {
                    name: [array.tobytes() for array in arrays]
                    for name, arrays in zip(Block._fields, zip(*chunks))
                }
                yield pa.record_batch(columns | {"shard": shard_ids.astype(np.int32)})

        # Bin before repartitioning, so that the shuffle moves one byte per feature instead of eight.
        keyed_df = df.select(
            INPUTS_COLUMN, "label", "fold", random_sort_key(seed, "trees").alias("draw")
        )
        blocks_df = materialize(
            keyed_df.mapInArrow(bin_and_shard, BLOCK_SCHEMA).repartitionById(
                n_shards, "shard"
            )
        )
        self.blocks: RDD = blocks_df.rdd.map(_deserialize_block).mapPartitions(
            coalesce_blocks
        )

    def shards(self, tasks_per_shard: int = 1) -> int:
        """Return the number of shards to use when ``tasks_per_shard`` tasks process each one."""
        cores = self.spark.sparkContext.defaultParallelism
        useful_shards = min(
            cores // tasks_per_shard, math.ceil(self.size / MIN_ROWS_PER_TASK)
        )
        # A multiple of this leaves no core idle during the last wave of tasks in a pass.
        full_wave_shards = cores // math.gcd(cores, tasks_per_shard)
        step = full_wave_shards if self.size >= full_wave_shards * BLOCK_ROWS else 1
        return max(1, useful_shards, step * math.ceil(self.size / MAX_TASK_ROWS / step))

    def class_weights(self, held_out: int = NO_FOLD) -> np.ndarray:
        """Return balanced class weights for the rows outside the held-out fold, averaging 1 over those rows."""
        counts = np.zeros(N_CLASSES)
        for fold, label, count in self._counts:
            counts[label] += count * (fold != held_out)
        return (
            (counts > 0)
            * counts.sum()
            / np.maximum(counts * np.count_nonzero(counts), 1)
        )


def sum_and_decide(
    partial_sums: RDD,
    n_keys: int,
    n_shards: int,
    decide: Callable[[int, np.ndarray], tuple],
) -> dict[int, tuple]:
    """Sum ``((key, shard), array)`` pairs across shards and return the small result of ``decide`` per key.

    Uses tree aggregation: no reducer receives more than ``FAN_IN`` arrays per key, and at most
    that many are collected to the driver.
    """
    while n_shards > 1 and n_shards * n_keys > FAN_IN:
        n_shards = math.ceil(n_shards / FAN_IN)
        n_partitions = min(n_shards * n_keys, partial_sums.getNumPartitions())
        rekeyed = partial_sums.map(
            lambda pair: ((pair[0][0], pair[0][1] // FAN_IN), pair[1])
        )
        partial_sums = rekeyed.reduceByKey(operator.add, n_partitions)
    if n_shards == 1:
        return partial_sums.map(
            lambda pair: (pair[0][0], decide(pair[0][0], pair[1]))
        ).collectAsMap()
    totals = {}
    for (key, _), array in partial_sums.collect():
        totals[key] = totals.get(key, 0) + array
    return {key: decide(key, array) for key, array in totals.items()}
