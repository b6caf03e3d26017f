"""Base class for trained forests and boosted trees: the tree table, scoring and persistence."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, length

from kerbwatch.functions.severity import N_CLASSES
from kerbwatch.models.binning import bin_inputs
from kerbwatch.models.inputs import INPUTS_COLUMN
from kerbwatch.sources import files
from kerbwatch.staging import stage

TREE_SCHEMA = "tree int, nodes binary"

# Models up to this size are broadcast. Tasks stream larger models from files, TREES_PER_READ trees
# at a time, once for every BATCHES_PER_SWEEP batches of rows.
BROADCAST_MODEL_BYTES = 128 * 2**20
TREES_PER_READ = 4
BATCHES_PER_SWEEP = 50


class TreeEnsemble(ABC):
    """An ensemble over binned features, stored as one row per tree with ``nodes`` serialized as ``node_type``."""

    node_type: np.dtype
    # Takes deserialized trees and bins, and returns the summed scores with shape (classes, rows).
    score: Callable[[list[np.ndarray], np.ndarray], np.ndarray]

    def __init__(self, trees: DataFrame, edges: list[list[float]]):
        self.trees, self.edges = trees, edges

    @abstractmethod
    def odds(self, scores: Column, label: int) -> Column:
        """Return the unnormalized probability of a class."""

    def add_probabilities(self, df: DataFrame) -> DataFrame:
        """Score the ``inputs`` array column and add a ``probabilities`` array with one entry per class."""
        score, edges, (load_trees, batches_per_chunk) = (
            self.score,
            self.edges,
            self._tree_supply,
        )

        @arrow_udf("array<double>")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in batched(
                (bin_inputs(inputs, edges) for inputs in batches), batches_per_chunk
            ):
                bins = np.hstack(chunk)
                scores = np.zeros((N_CLASSES, bins.shape[1]))
                for trees in load_trees():
                    scores += score(trees, bins)
                offsets = np.arange(bins.shape[1] + 1, dtype=np.int32) * N_CLASSES
                yield pa.ListArray.from_arrays(offsets, scores.T.ravel())

        odds = [self.odds(col("probabilities"), label) for label in range(N_CLASSES)]
        probabilities = array(*(class_odds / sum(odds) for class_odds in odds))
        return df.withColumn("probabilities", score_batches(INPUTS_COLUMN)).withColumn(
            "probabilities", probabilities
        )

    def importances(self) -> list[float]:
        """Return feature importances as each feature's share of the total split gain."""
        node_type = self.node_type
        n_features = len(self.edges)

        def sum_gain_by_feature(row) -> np.ndarray:
            nodes = np.frombuffer(row.nodes, node_type)
            return np.bincount(nodes["input"], nodes["gain"], n_features)

        gains = self.trees.rdd.map(sum_gain_by_feature).sum()
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, folder: str) -> None:
        """Write the trees as Parquet and the bin edges as JSON."""
        self.trees.write.parquet(f"{folder}/trees")
        files.write_json(self.trees.sparkSession, f"{folder}/edges.json", self.edges)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        trees = spark.read.schema(TREE_SCHEMA).parquet(
            files.escape_glob(f"{folder}/trees")
        )
        return cls(trees, files.read_json(spark, f"{folder}/edges.json"))

    @cached_property
    def _tree_supply(self) -> tuple[Callable[[], Iterator[list[np.ndarray]]], int]:
        """Return a loader that tasks call to iterate over all trees, and the number of batches to score per call."""
        sc = self.trees.sparkSession.sparkContext
        node_type = self.node_type
        if (
            self.trees.agg(F.sum(length("nodes"))).first()[0] or 0
        ) <= BROADCAST_MODEL_BYTES:
            broadcast_trees = sc.broadcast(
                [
                    np.frombuffer(row.nodes, node_type)
                    for row in sorted(self.trees.collect())
                ]
            )
            return lambda: iter([broadcast_trees.value]), 1

        paths = sorted(stage(self.trees).inputFiles())
        for path in paths:
            sc.addFile(path)

        def stream_trees() -> Iterator[list[np.ndarray]]:
            for path in paths:
                with pq.ParquetFile(SparkFiles.get(path.rpartition("/")[2])) as file:
                    for trees in file.iter_batches(TREES_PER_READ, columns=["nodes"]):
                        yield [
                            np.frombuffer(nodes.as_buffer(), node_type)
                            for nodes in trees["nodes"]
                        ]

        return stream_trees, BATCHES_PER_SWEEP
