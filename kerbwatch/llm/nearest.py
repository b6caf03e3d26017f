"""Approximate nearest neighbour search by cosine similarity, using a distributed kd-tree.

The top of the tree is fitted on a bounded sample and assigns every vector to a *cell*; an oversized
cell is salted into parts. Each task builds and searches the subtrees for its cells
(:mod:`kerbwatch.llm.kd_search`). A query first probes its own cell, and then only those cells that
the chi-square test does not prune.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, desc, lit, when, xxhash64

from kerbwatch.llm.batches import Batches, group_offsets
from kerbwatch.llm.corpus import (
    explode_salts,
    compute_task_size,
    deduplicate_by_key,
    salt_for_key,
)
from kerbwatch.llm.kd_search import (
    LEAF_SIZE,
    KdTree,
    chi_square_quantile,
    squared_search_radius,
    read_points,
    search,
)
from kerbwatch.operators.joins import shuffled
from kerbwatch.operators.ordering import top_per_group
from kerbwatch.session import materialize, register_pickle_by_value
from kerbwatch.staging import Staging

register_pickle_by_value(__name__)

# Bounds on the vector components per cell, which otherwise holds one task's even share of the total.
CELL_COMPONENTS = (2**16, 2**21)
# Sample rows needed to fit a cell, and queries per batched tree traversal.
SAMPLES_PER_CELL = 64
QUERY_BLOCK_SIZE = 256

CELL_ASSIGNMENT_COLUMNS = ("cell", "part", "is_query")
MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. A true neighbour is found with a probability of at least ``confidence``.

    ``sample_rows`` limits the sample used to fit the cells; every row is indexed.
    """

    projections: int = 10
    confidence: float = 0.98
    sample_rows: int = 50_000
    seed: int = 42


def _blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row, QUERY_BLOCK_SIZE)
        for batch in batches
        for row in range(0, len(batch), QUERY_BLOCK_SIZE)
    )


@dataclass(frozen=True)
class _Index:
    """Index state sent to tasks: the projection matrix, the top of the tree and the chi-square quantile."""

    directions: np.ndarray
    top: KdTree
    quantile: float
    k: int

    def to_own_cell(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = [
                self.top.leaf_of(read_points(b, self.directions).projections)
                for b in _blocks([batch])
            ]
            yield batch.append_column("cell", pa.array(np.concatenate(cells)))

    def to_cells_in_reach(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            sq_distances = self.top.gaps(
                read_points(block, self.directions).projections
            )
            queries, cells = np.nonzero(
                sq_distances
                <= squared_search_radius(block["floor"].to_numpy(), self.quantile)[
                    :, None
                ]
            )
            yield block.take(queries).append_column("cell", pa.array(cells))

    def search_cells(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Build a kd-tree over each part's vectors, then search it with the query rows that follow them."""
        runs = (
            b[start:end]
            for b in filter(len, batches)
            for start, end in pairwise(group_offsets(b, CELL_ASSIGNMENT_COLUMNS))
        )
        indexed_part = None
        for (*part, is_query), rows in groupby(
            runs, lambda run: [run[name][0].as_py() for name in CELL_ASSIGNMENT_COLUMNS]
        ):
            if not is_query:
                indexed_part = part
                points = read_points(pa.concat_batches(list(rows)), self.directions)
                tree = KdTree(points.projections, len(points.ids) / LEAF_SIZE)
                continue
            for block in _blocks(rows) if part == indexed_part else ():
                queries = read_points(block, self.directions)
                scores, ids = search(
                    points,
                    tree,
                    queries,
                    block["floor"].to_numpy(),
                    self.k,
                    self.quantile,
                )
                matches = {
                    "query_id": queries.ids.repeat(self.k),
                    "vec_id": ids.ravel(),
                    "score": scores.ravel(),
                }
                yield pa.record_batch(matches).filter(scores.ravel() > -np.inf)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embeddings = vectors.select(col("vec_id").cast("long"), "embedding")
    return deduplicate_by_key(embeddings, "vec_id", "embedding").where(
        "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE) AND exists(embedding, x -> x <> 0)"
    )


def _fit_partition_tree(
    points: DataFrame, directions: np.ndarray, n_cells: float, settings: IndexSettings
) -> KdTree:
    def project(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            projections = read_points(block, directions).projections
            yield pa.record_batch(
                {"vec_id": block["vec_id"], "projection": list(projections)}
            )

    sample_ids = (
        points.select("vec_id").orderBy(xxhash64("vec_id")).limit(settings.sample_rows)
    )
    sample = points.join(broadcast(sample_ids), "vec_id").mapInArrow(
        project, "vec_id long, projection array<double>"
    )
    flat = (
        sample.toArrow()
        .sort_by("vec_id")["projection"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    projections = flat.reshape(-1, settings.projections)
    return KdTree(projections, min(n_cells, len(projections) / SAMPLES_PER_CELL))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by cosine similarity, excluding the query's own id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact cosine ``score``; ties go to the smaller id. Vectors that
    are null, empty or zero, or contain a null or non-finite component, are dropped, as are rows with a
    null id. Duplicate ids are deduplicated by keeping the greatest vector, and shorter vectors are
    zero-padded. If either table is empty, so is the result.
    """
    if k < 1 or not 0 < settings.confidence < 1:
        raise ValueError("k must be at least 1, and the confidence must be in (0, 1).")
    points = _filter_valid_vectors(vectors)
    query_points = _filter_valid_vectors(queries)
    sizes = points.selectExpr("size(embedding) AS size", "1 AS n").union(
        query_points.selectExpr("size(embedding)", "0")
    )
    n_dims, n_points = sizes.selectExpr(
        "ifnull(max(size), 1)", "ifnull(sum(n), 0)"
    ).first()
    cell_rows = max(
        1,
        compute_task_size(vectors.sparkSession, n_points * n_dims, *CELL_COMPONENTS)
        // n_dims,
    )
    directions = np.random.default_rng(settings.seed).normal(
        size=(n_dims, settings.projections)
    )
    partition_tree = _fit_partition_tree(
        points, directions, 2 * n_points / cell_rows, settings
    )
    index = _Index(
        directions,
        partition_tree,
        chi_square_quantile(settings.confidence, settings.projections),
        k,
    )

    def assign_cells(df: DataFrame, assign_fn) -> DataFrame:
        return df.mapInArrow(
            assign_fn, df.withColumn("cell", lit(None).cast("long")).schema
        )

    with Staging(vectors.sparkSession) as staging:
        assigned = staging.temporary(assign_cells(points, index.to_own_cell))
        # Safe to broadcast: there is at most one cell per leaf of the tree fitted on the bounded sample.
        salt_counts = broadcast(
            materialize(
                assigned.groupBy("cell").agg(
                    ceil(count("*") / cell_rows).alias("parts")
                )
            )
        )
        salted = assigned.join(salt_counts, "cell").withColumns(
            {"part": salt_for_key("vec_id", "parts"), "is_query": lit(0)}
        )

        def find_matches(probes: DataFrame) -> DataFrame:
            combined = salted.unionByName(
                probes.withColumn("is_query", lit(1)), allowMissingColumns=True
            )
            partitioned = combined.select(
                *CELL_ASSIGNMENT_COLUMNS, "vec_id", "embedding", "floor"
            ).repartition("cell", "part")
            return partitioned.sortWithinPartitions(
                *CELL_ASSIGNMENT_COLUMNS, "vec_id"
            ).mapInArrow(index.search_cells, MATCH_SCHEMA)

        query_cells = assign_cells(query_points, index.to_own_cell)
        first_pass = staging.temporary(
            find_matches(
                query_cells.withColumns({"part": lit(0), "floor": lit(-np.inf)})
            )
        )
        min_scores = first_pass.groupBy(col("query_id").alias("vec_id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        bounded_queries = query_cells.withColumnRenamed("cell", "home").join(
            shuffled(min_scores), "vec_id", "left"
        )
        probes = (
            assign_cells(
                bounded_queries.fillna(-np.inf, ["floor"]), index.to_cells_in_reach
            )
            .join(salt_counts, "cell")
            .withColumn("part", explode_salts("parts"))
            .where("cell <> home OR part > 0")
        )
        top_k = top_per_group(
            first_pass.union(find_matches(probes)),
            ["query_id"],
            [desc("score"), "vec_id"],
            k,
            "rank",
        )
        return staging.result(top_k.select("query_id", "rank", "vec_id", "score"))
