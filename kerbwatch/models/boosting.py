"""Distributed multi-class gradient-boosted trees with L1 and L2 leaf regularization.

MLlib's boosting is binary, has no regularization and runs a job for every level of every tree. Here
the rows stay in their partitions, tasks sum gradients by bin, and Spark aggregates the sums, so every
split and leaf value is based on all partitions. Each round adds one tree with a value per class in
each leaf, and a tree uses its leaf budget on the splits with the highest gain.

Each pass recomputes the gradients, starts at most one round, grows the in-progress trees by a level, and
finalizes the oldest if it is fully grown. Leaf values are Newton steps on the residuals of all earlier
rounds. Split selection ignores earlier rounds that are still in progress, of which there are at most
``max_lag``; with 0, this is standard sequential boosting. Several fits share the same passes and rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, exp, get

from kerbwatch.functions.severity import N_CLASSES
from kerbwatch.models.binning import (
    NO_FOLD,
    BinnedRows,
    Block,
    coalesce_blocks,
    generate_odd_salts,
    pack_block,
    sum_and_decide,
)
from kerbwatch.models.ensemble import TREE_SCHEMA, TreeEnsemble
from kerbwatch.models.gradients import (
    LEAF_DTYPE,
    SPLIT_DTYPE,
    SplitCandidates,
    PartialTree,
    Scan,
    BoostingStep,
    advance_rounds,
    compute_gradient_sums,
    predict_margins,
)
from kerbwatch.operators.evaluation import MODEL
from kerbwatch.session import broadcast_with_code, create_small_dataframe
from kerbwatch.settings import BoostingSettings

# Maximum fits per task; this bounds the margins and sums that it holds in memory.
GROUP_FITS = 12
# Even a few fits are split into up to this many groups, because fewer shards mean fewer partial sums to transfer.
SPARE_GROUPS = 8
# With this many fits per core, assigning whole fits balances the load well enough.
FITS_PER_CORE = 4
# Rows per histogram scan; the more there are, the more trees a cohort can serve.
SCAN_ROWS = 300_000
# Intervals, in passes, for re-caching and for checkpointing the margins.
STORE_PASSES = 10
CHECKPOINT_PASSES = 100


class BoostedTrees(TreeEnsemble):
    """A boosted ensemble whose probabilities are the softmax of the summed leaf values per class."""

    node_type = LEAF_DTYPE
    score = staticmethod(predict_margins)

    def odds(self, scores: Column, label: int) -> Column:
        return exp(get(scores, label) - array_max(scores))


@dataclass
class BoostingFit:
    """A boosted model to train on all rows outside the ``held_out`` fold.

    Training sets ``trees`` and ``outcomes``, the held-out confusion matrix (actual by predicted class).
    """

    settings: BoostingSettings
    held_out: int = NO_FOLD
    trees: np.ndarray | None = None
    outcomes: np.ndarray | None = None


def _choose_group_count(n_fits: int, cores: int) -> int:
    """Choose the number of fit groups; with many fits, a multiple of ``cores`` uses all cores without extra shards."""
    min_groups = math.ceil(n_fits / GROUP_FITS)
    if n_fits >= FITS_PER_CORE * cores:
        return min(n_fits, cores * math.ceil(min_groups / cores))
    return max(min_groups, min(n_fits, cores, SPARE_GROUPS))


def _assign_fits_to_groups(
    fits: Sequence[BoostingFit], n_groups: int
) -> list[list[int]]:
    """Assign each fit, longest first, to the least-loaded group, so that groups stay balanced as fits finish."""
    # Cost grows with depth and leaf count; 16 leaves cost about one level, and the gradients about three levels.
    costs = [
        3 + cfg.max_depth + min(cfg.max_leaves, 2**cfg.max_depth) / 16
        for cfg in (fit.settings for fit in fits)
    ]
    groups = [[] for _ in range(n_groups)]
    for fit_id in sorted(
        range(len(fits)), key=lambda fit_id: -fits[fit_id].settings.n_rounds
    ):
        min(groups, key=lambda group: sum(costs[member] for member in group)).append(
            fit_id
        )
    return groups


class _BoostingState:
    """Training state of one fit: its finished and in-progress trees."""

    def __init__(self, fit: BoostingFit, data: BinnedRows):
        settings = fit.settings
        n_features = len(data.edges)
        if not (
            2 <= settings.max_leaves <= 256
            and 1 <= settings.max_depth <= 60
            and settings.max_lag >= 0
        ):
            raise ValueError(
                "Boosting needs 2 to 256 leaves, a depth of 1 to 60 and a lag of 0 or more."
            )
        self.trees = np.zeros((settings.n_rounds, settings.max_leaves), LEAF_DTYPE)
        self._open: list[PartialTree] = []
        self._stored = self._finished = 0
        self._max_lag = settings.max_lag
        permutations = (
            np.random.default_rng(data.seed)
            .random((settings.n_rounds, n_features))
            .argsort()
        )
        self._allowed = permutations < max(
            1, round(settings.input_fraction * n_features)
        )
        self._salts = generate_odd_salts(data.seed, settings.n_rounds)
        self._constants = (
            data.class_weights(fit.held_out),
            fit.held_out,
            asdict(settings),
        )

    @property
    def is_done(self) -> bool:
        return self._finished == len(self.trees)

    def take_finished(self) -> np.ndarray:
        """Return the trees finished since the last call; the caller must add them to the cached margins."""
        start, self._stored = self._stored, self._finished
        return self.trees[start : self._finished]

    def next_step(self) -> BoostingStep:
        """Build the step for the next pass, starting a new round if ``max_lag`` allows."""
        next_round = self._finished + len(self._open)
        if next_round < len(self.trees) and len(self._open) <= self._max_lag:
            splits = np.zeros(self.trees.shape[1], SPLIT_DTYPE)
            self._open.append(
                PartialTree(
                    splits, {1: 0}, self._allowed[next_round], self._salts[next_round]
                )
            )
        return BoostingStep(
            self.trees[self._stored : self._finished], self._open, *self._constants
        )

    def advance(
        self, finished_tree: np.ndarray | None, open_trees: list[PartialTree]
    ) -> None:
        """Update the state with the result of a pass."""
        self._open = open_trees
        if finished_tree is not None:
            self.trees[self._finished] = finished_tree
            self._finished += 1


def _cache_rdd(rdd: RDD, durable: bool) -> RDD:
    """Cache the RDD. If ``durable``, also truncate its lineage with a checkpoint in the shared directory."""
    # With a batch size of 1, two RDDs are zipped in the JVM without extra Python workers.
    # The elements are already pickled; serializing them again would make every pass decompress them.
    rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    if durable:
        rdd.checkpoint()
    return rdd


class _TrainingCache:
    """Caches a single sharded copy of the packed blocks, along with the margins of each group of fits.

    Each task processes one shard for one group.
    """

    def __init__(self, data: BinnedRows, fits: Sequence[BoostingFit]):
        self._spark = data.spark
        self._context = data.spark.sparkContext
        candidates = SplitCandidates(data.edges)

        def build_scan(block: Block) -> Scan:
            return Scan(
                *pack_block(block.take(block.folds.argsort(kind="stable"))), candidates
            )

        # Broadcast the code and the split candidates once to avoid pickling them again on every pass.
        self._kit = helpers = broadcast_with_code(
            data.spark, (build_scan, compute_gradient_sums, advance_rounds, candidates)
        )
        self._groups = groups = _assign_fits_to_groups(
            fits, _choose_group_count(len(fits), self._context.defaultParallelism)
        )
        blocks = data.blocks.coalesce(data.shards(len(groups)))
        scans = blocks.mapPartitions(partial(coalesce_blocks, size=SCAN_ROWS)).map(
            lambda block: helpers.value[0](block)
        )

        def init_margins(group: list[int], scan: Scan) -> dict[int, np.ndarray]:
            return {
                fit_id: np.zeros((N_CLASSES, scan.sets.n_rows), np.float32)
                for fit_id in group
            }

        self._blocks = _cache_rdd(scans, durable=False)
        self._margins = []
        self._updates = []
        self._store(
            [self._blocks.map(partial(init_margins, group)) for group in groups],
            durable=False,
        )

    def _store(self, margins: list[RDD], durable: bool) -> None:
        stale_margins, self._margins = self._margins, [
            _cache_rdd(rdd, durable) for rdd in margins
        ]
        self._tasks = self._context.union(
            [self._blocks.zip(rdd) for rdd in self._margins]
        )
        self._tasks.count()
        for rdd in stale_margins:
            rdd.unpersist()

    def add_to_margins(self, trees: Sequence[np.ndarray], durable: bool) -> None:
        """Add the predictions of each fit's newly finished trees to the cached margins."""

        def add_predictions(
            trees_by_fit: dict[int, np.ndarray], item: tuple
        ) -> dict[int, np.ndarray]:
            scan, margins = item
            return {
                fit_id: fit_margins + scan.margins(trees_by_fit[fit_id])
                for fit_id, fit_margins in margins.items()
            }

        def update_group_margins(margins: RDD, group: list[int]) -> RDD:
            # Broadcast only this group's trees, keeping them out of the lineage that every later task receives.
            update = broadcast_with_code(
                self._spark,
                partial(add_predictions, {fit_id: trees[fit_id] for fit_id in group}),
            )
            self._updates.append(update)
            return self._blocks.zip(margins).map(lambda item: update.value(item))

        self._store(
            list(map(update_group_margins, self._margins, self._groups)), durable
        )

    def run_pass(self, steps: dict[int, BoostingStep]) -> dict[int, tuple]:
        """Run one Spark job that advances every unfinished fit by one step."""
        n_shards = self._blocks.getNumPartitions()
        helpers = self._kit

        def sum_partition(partition_id: int, items: Iterator) -> Iterator[tuple]:
            (_, compute_sums, _, candidates), sums = helpers.value, {}
            for scan, margins in items:
                folds = {
                    fit_id: steps[fit_id].held_out
                    for fit_id in margins.keys() & steps.keys()
                }
                for fold, fit_ids in groupby(sorted(folds, key=folds.get), folds.get):
                    training, excluded = scan.without_fold(fold)
                    for fit_id in fit_ids:
                        scan_sums = compute_sums(
                            training,
                            np.delete(margins[fit_id], excluded, axis=1),
                            steps[fit_id],
                            candidates,
                        )
                        sums[fit_id] = (
                            sums[fit_id] + scan_sums if fit_id in sums else scan_sums
                        )
            return (
                ((fit_id, partition_id % n_shards), fit_sums)
                for fit_id, fit_sums in sums.items()
            )

        def advance_fit(fit_id: int, sums: np.ndarray) -> tuple:
            *_, advance, candidates = helpers.value
            return advance(sums, steps[fit_id], candidates)

        return sum_and_decide(
            self._tasks.mapPartitionsWithIndex(sum_partition),
            len(steps),
            n_shards,
            advance_fit,
        )

    def outcomes(self, held_out: Sequence[int]) -> dict[int, np.ndarray]:
        """Return each fit's held-out confusion matrix (actual by predicted class)."""

        def count_outcomes(item: tuple) -> Iterator[tuple]:
            block, margins = item[0].packed, item[1]
            for fit_id, fit_margins in margins.items():
                cells = (block.labels * N_CLASSES + fit_margins.argmax(axis=0))[
                    block.folds == held_out[fit_id]
                ]
                yield fit_id, np.bincount(cells, minlength=N_CLASSES**2).reshape(
                    N_CLASSES, -1
                )

        return self._tasks.flatMap(count_outcomes).reduceByKey(np.add).collectAsMap()

    def release(self) -> None:
        """Unpersist the cached RDDs and destroy the broadcast variables."""
        for rdd in (self._blocks, *self._margins):
            rdd.unpersist()
        for broadcast in (self._kit, *self._updates):
            broadcast.destroy()


def boost(data: BinnedRows, fits: Sequence[BoostingFit]) -> None:
    """Fit all models in shared passes, with the same results as fitting each separately."""
    states = [_BoostingState(fit, data) for fit in fits]
    cache, n_passes = _TrainingCache(data, fits), 0
    try:
        while steps := {
            fit_id: state.next_step()
            for fit_id, state in enumerate(states)
            if not state.is_done
        }:
            for fit_id, result in cache.run_pass(steps).items():
                states[fit_id].advance(*result)
            n_passes += 1
            if n_passes % STORE_PASSES == 0 or all(state.is_done for state in states):
                finished_trees = [state.take_finished() for state in states]
                cache.add_to_margins(
                    finished_trees, durable=n_passes % CHECKPOINT_PASSES == 0
                )
        outcomes = cache.outcomes([fit.held_out for fit in fits])
    finally:
        cache.release()
    for fit_id, fit in enumerate(fits):
        fit.trees, fit.outcomes = states[fit_id].trees, outcomes[fit_id]


def get_held_out_outcomes(
    spark: SparkSession, fits: Sequence[BoostingFit]
) -> DataFrame:
    """Return the held-out confusion counts of trained fits, each identified by its index in ``fits``."""
    rows = [
        (fit_id, int(actual), int(predicted), int(fit.outcomes[actual, predicted]))
        for fit_id, fit in enumerate(fits)
        for actual, predicted in np.argwhere(fit.outcomes)
    ]
    return create_small_dataframe(
        spark, rows, f"{MODEL} int, actual int, prediction int, count bigint"
    )


def fit_boosted(data: BinnedRows, settings: BoostingSettings) -> BoostedTrees:
    """Fit boosted trees on all rows, with balanced class weights."""
    fit = BoostingFit(settings)
    boost(data, [fit])
    serialized_trees = [
        (tree_id, tree.tobytes()) for tree_id, tree in enumerate(fit.trees)
    ]
    return BoostedTrees(
        create_small_dataframe(data.spark, serialized_trees, TREE_SCHEMA), data.edges
    )
