"""Pack pieces of tokenised documents into training sequences with little padding.

Spark counts the pieces by length, a packing plan is built from that histogram (:mod:`kerbwatch.llm.patterns`),
and the n-th piece of each length is assigned to the plan's n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    struct,
    when,
)

from kerbwatch.llm.patterns import Pattern, plan_packing
from kerbwatch.operators.joins import shuffled
from kerbwatch.operators.ordering import with_running_sums
from kerbwatch.session import create_small_dataframe
from kerbwatch.staging import stage

PIECE_KEY = ["doc_id", "piece"]
SLOT_SCHEMA = "length long, first_rank long, n_ranks long, first_sequence long, first_offset long, copies long"


def _slots(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_SCHEMA`` row per pattern and length, mapping a range of piece ranks to sequence positions."""
    next_rank, sequence_id = Counter(), 0
    for pattern, count in sorted(plan.items()):
        offset = 0
        for length, run in groupby(pattern):
            copies = len(list(run))
            yield length, next_rank[length], copies * count, sequence_id, offset, copies
            next_rank[length] += copies * count
            offset += copies * length
        sequence_id += count


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    ``pieces`` is keyed by ``doc_id`` and ``piece``, and has a ``length`` from 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced and all others pass through unchanged. Pieces of
    equal length are assigned in key order. Empty input gives an empty result.
    """
    staged = stage(pieces.drop("sequence_id", "offset"))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in staged.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
        histogram[length] = count
    # Safe to broadcast: the plan has a few patterns per possible length, regardless of the number of pieces.
    slots = broadcast(
        create_small_dataframe(
            pieces.sparkSession, _slots(plan_packing(histogram)), SLOT_SCHEMA
        )
    )
    ranked = with_running_sums(
        staged.select(*PIECE_KEY, "length", lit(1).alias("n")),
        ["length"],
        PIECE_KEY,
        ["n"],
    )
    assignments = (
        ranked.join(slots, "length")
        .withColumn("turn", expr("n_so_far - 1 - first_rank"))
        .where("turn >= 0 AND turn < n_ranks")
        .selectExpr(
            *PIECE_KEY,
            "first_sequence + turn DIV copies AS sequence_id",
            "first_offset + turn % copies * length AS offset",
        )
    )
    return staged.join(shuffled(assignments), PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    members = array_sort(collect_list(struct("offset", "ids"))).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .selectExpr(
            "sequence_id",
            "aggregate(members.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
            "members.offset AS offsets",
        )
    )
