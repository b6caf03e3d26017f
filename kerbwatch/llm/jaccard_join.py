"""Group near-duplicate documents by word-shingle similarity, using an exact parity-sketch join.

Sketches are joined on equal blocks within size bands (see :mod:`kerbwatch.llm.parity_sketch`).
Documents that share a block are never self-joined, because a cluster of near duplicates would
produce a quadratic number of rows. Instead, each document is assigned to the *leader* (minimum id)
of its most frequent block, and documents with the same leader form a *cell*. When two cells share
a block, the larger by weight is the *host* and the other is its *guest*. A *tile* pairs a bounded
partition of a host with a bounded partition of all its guests. A single task filters the tile by
Hamming distance, verifies candidates on their words, and reduces the edges to a spanning forest.

Leader groups that exceed one partition are pre-clustered in a linear pass. Cells whose documents
are already connected after that pass need not be compared with each other.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    min_by,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from kerbwatch.llm.components import connected_components
from kerbwatch.llm.corpus import (
    explode_salts,
    compute_task_size,
    materialize_narrow,
    salt_for_key,
    split_join_candidates,
    select_texts,
)
from kerbwatch.llm.parity_sketch import (
    BAND_MASK,
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    ParitySketcher,
)
from kerbwatch.operators.joins import left_join_skewed, shuffled
from kerbwatch.operators.ordering import top_per_group
from kerbwatch.staging import Staging

# A cell partition holds an even per-task share of the text bytes, clamped to these bounds. Each
# document adds a fixed overhead, so that partitions of short documents are bounded too.
CELL_BYTES = (2**20, 2**22)
DOCUMENT_BYTES = 256

# Documents replicated to every partition of a large group during pre-clustering, to connect the partitions.
PIVOTS = 16


def _select_blocking_keys(sketches: DataFrame, staging: Staging) -> DataFrame:
    """Return each candidate document's ``leader`` and the ``blocks`` to use as its join keys.

    Each sketch drops its ``spare`` most frequent blocks (prefix filtering). All sketches rank blocks
    in the same order, so two sufficiently similar sketches both keep their rarest shared block.
    """
    postings = sketches.select("doc_id", explode("blocks").alias("block"))
    counts = postings.groupBy("block").agg(
        count("*").alias("holders"), F.min("doc_id").alias("leader")
    )
    shared_blocks = staging.temporary(counts.where("holders > 1"))
    entry = struct(col("blocks")[0].bitwiseAND(BAND_MASK), "spare")
    spare_counts = (
        sketches.where("n_shingles > 0")
        .groupBy("doc_id")
        .agg(map_from_entries(collect_list(entry)))
    )
    band = col("block").bitwiseAND(BAND_MASK)
    frequency_window = Window.partitionBy("doc_id", band).orderBy(
        desc("holders"), "block"
    )
    return staging.temporary(
        postings.join(shuffled(shared_blocks), "block")
        .join(shuffled(spare_counts.toDF("doc_id", "spares")), "doc_id")
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") > col("spares")[band])
        .groupBy("doc_id")
        .agg(
            min_by("leader", struct(-col("holders"), "leader")).alias("leader"),
            collect_list("block").alias("blocks"),
        )
    )


def _find_similar_pairs(assignments: DataFrame, sketcher: ParitySketcher) -> DataFrame:
    tiles = assignments.select("tile", "side", "label", "text").repartition("tile")
    return tiles.sortWithinPartitions("tile", "side", "label").mapInArrow(
        sketcher.link_tiles, LINK_SCHEMA
    )


class _JoinSizing(NamedTuple):
    """The number of candidate documents and the target weight, in bytes, of a host or guest partition."""

    n_members: int
    part_weight: int

    def parts_for(self, weight: Column) -> Column:
        """Return the number of partitions needed for ``weight``."""
        return greatest(ceil(weight / self.part_weight), lit(1))

    def weigh(self, members: DataFrame, *keys: str) -> DataFrame:
        """Materialize each group's total weight (``load``) and partition count (``parts``)."""
        totals = members.groupBy(*keys).agg(F.sum("weight").alias("load"))
        return materialize_narrow(
            totals.withColumn("parts", self.parts_for(col("load"))), self.n_members
        )


def _precluster_large_groups(
    members: DataFrame, sizing: _JoinSizing, sketcher: ParitySketcher, staging: Staging
) -> DataFrame:
    """Add a ``label`` shared only by connected documents, copied to ``settled`` if they exceed one partition."""
    self_labelled = members.withColumn("label", col("doc_id"))
    large_groups = sizing.weigh(members, "leader").where("parts > 1")
    if large_groups.isEmpty():
        return self_labelled.withColumn("settled", lit(None).cast("long"))
    group_docs = left_join_skewed(
        self_labelled.drop("blocks"), large_groups, ["leader"]
    ).where("parts > 1")
    pivots = top_per_group(
        group_docs, ["leader"], [xxhash64("doc_id"), "doc_id"], PIVOTS, "rank"
    )
    salted = group_docs.withColumn("part", salt_for_key("doc_id", "parts")).unionByName(
        pivots.drop("rank").withColumn("part", explode_salts("parts"))
    )
    edges = _find_similar_pairs(
        salted.withColumns({"tile": xxhash64("leader", "part"), "side": lit(0)}),
        sketcher,
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    labelled = staging.temporary(
        left_join_skewed(members, components, ["doc_id"]).withColumn(
            "label", coalesce("component", "doc_id")
        )
    )
    large_clusters = sizing.weigh(labelled, "leader", "label").where("parts > 1")
    settled_labels = large_clusters.selectExpr("leader", "label", "label AS settled")
    return left_join_skewed(labelled, settled_labels, ["leader", "label"])


def _replicate_to_tiles(members: DataFrame, sizing: _JoinSizing) -> DataFrame:
    """Replicate each document to every ``tile`` it belongs to, with ``side`` 0 for hosts and 1 for guests."""
    members = members.withColumn("cell", struct("leader", "settled"))
    cell_blocks = members.select("cell", explode("blocks").alias("block")).distinct()
    cell_blocks = left_join_skewed(cell_blocks, sizing.weigh(members, "cell"), ["cell"])
    hosts = cell_blocks.selectExpr(
        "block", "cell AS host", "load AS host_load", "parts"
    )
    cell_pairs = materialize_narrow(
        cell_blocks.drop("parts")
        .join(shuffled(hosts), "block")
        .where("(load < host_load OR load = host_load AND cell <= host)")
        .where("(cell.settled = host.settled) IS NOT TRUE")
        .select("host", "parts", "cell", "load")
        .distinct(),
        sizing.n_members,
    )
    # A host with multiple partitions is also its own guest, so that they are compared with each other.
    is_guest = expr("cell <> host OR parts > 1")
    n_guest_parts = sizing.parts_for(F.sum(when(is_guest, col("load")))).alias(
        "benches"
    )
    part_counts = materialize_narrow(
        cell_pairs.groupBy("host", "parts").agg(n_guest_parts), sizing.n_members
    )
    guests = left_join_skewed(
        cell_pairs.where(is_guest), part_counts.drop("parts"), ["host"]
    )
    roles = part_counts.selectExpr(
        "host AS cell", "host", "0 AS side", "parts AS n_own", "benches AS n_facing"
    ).union(guests.selectExpr("cell", "host", "1", "benches", "parts"))
    return (
        members.join(shuffled(roles), "cell")
        .withColumn("own", salt_for_key("doc_id", "n_own"))
        .withColumn("facing", explode_salts("n_facing"))
        .withColumn(
            "tile",
            expr(
                "if(side = 0, xxhash64(host, own, facing), xxhash64(host, facing, own))"
            ),
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words is a single shingle; a null text or one without words has no shingles and never matches.
    The threshold is inclusive. The join is exact: no match is missed and every match is verified.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the connected component)
    for each document. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the
    maximum text, and other columns are ignored. Empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be in (0, 1]."
        )
    texts = select_texts(docs)
    sketcher = ParitySketcher(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    with Staging(docs.sparkSession) as staging:
        sketches = staging.temporary(
            texts.mapInArrow(sketcher.list_sketches, SKETCH_SCHEMA)
        )
        blocking_keys = _select_blocking_keys(sketches, staging)
        candidate_texts, _ = split_join_candidates(texts, blocking_keys)
        candidates = candidate_texts.join(shuffled(blocking_keys), "doc_id")
        members = staging.temporary(
            candidates.withColumn("weight", octet_length("text") + DOCUMENT_BYTES)
        )
        n_members, total_weight = members.selectExpr(
            "count(*)", "ifnull(sum(weight), 0)"
        ).first()
        sizing = _JoinSizing(
            n_members, compute_task_size(docs.sparkSession, total_weight, *CELL_BYTES)
        )
        members = _precluster_large_groups(members, sizing, sketcher, staging)
        edges = _find_similar_pairs(
            _replicate_to_tiles(members, sizing), sketcher
        ).union(members.select("doc_id", "label"))
        components = connected_components(edges).withColumnRenamed("node", "doc_id")
        shingle_counts = sketches.select("doc_id", "n_shingles").distinct()
        return staging.result(
            shingle_counts.join(shuffled(components), "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
        )
