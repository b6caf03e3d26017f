"""Spark helpers for the text classifiers: bounded training samples and batch inference."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from kerbwatch.llm.batches import split_batches_by_bytes
from kerbwatch.llm.corpus import materialize_narrow
from kerbwatch.llm.subwords import SubwordSettings
from kerbwatch.operators.joins import left_join_skewed, shuffled
from kerbwatch.operators.ordering import top_per_group
from kerbwatch.session import (
    broadcast_with_code,
    register_pickle_by_value,
    create_small_dataframe,
)
from kerbwatch.staging import Staging

register_pickle_by_value(__name__)

# Bytes of text per inference batch. Larger batches recompute fewer word embeddings.
READ_BYTES = 4 * 2**20


class LabelledSample(NamedTuple):
    """Untruncated ``texts``, their ``labels`` as indices into ``classes``, and class sizes before sampling."""

    texts: pa.Array
    labels: np.ndarray
    classes: list
    class_sizes: np.ndarray


def draw_balanced_sample(
    texts: DataFrame, labels: DataFrame, settings: SubwordSettings
) -> LabelledSample:
    """Sample round-robin from the classes in ``(doc_id, label)``, up to the document and byte limits.

    Sampling order depends only on the ids and seed. Null labels and documents with conflicting labels
    are excluded.
    """
    label_bounds = labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    text_sizes = texts.select("doc_id", octet_length("text").alias("size"))
    sample_hash = xxhash64("doc_id", lit(settings.seed))
    max_docs = settings.sample_documents
    with Staging(texts.sparkSession) as staging:
        labelled_df = staging.temporary(
            text_sizes.join(shuffled(label_bounds.where("label = greatest")), "doc_id")
        )
        classes = materialize_narrow(
            labelled_df.groupBy("label").agg(count("*").alias("class_size")), max_docs
        )
        # Only the lowest hashes in a class can be sampled. Prefilter so that no task ranks a whole class.
        prefiltered_df = left_join_skewed(labelled_df, classes, ["label"]).where(
            (sample_hash / 2.0**64 + 0.5) * col("class_size") <= 1.1 * max_docs + 100
        )
        ranked_df = top_per_group(
            prefiltered_df, ["label"], [sample_hash, "doc_id"], max_docs, "turn"
        )
        candidates = ranked_df.orderBy("turn", "label").limit(max_docs).collect()
    sampled_rows = []
    remaining_bytes = settings.sample_bytes
    for candidate in candidates:
        if candidate.size <= remaining_bytes:
            sampled_rows.append(candidate)
            remaining_bytes -= candidate.size
    positions_df = create_small_dataframe(
        texts.sparkSession,
        enumerate(row.doc_id for row in sampled_rows),
        "place int, doc_id long",
    )
    sample_table = (
        texts.join(broadcast(positions_df), "doc_id").toArrow().sort_by("place")
    )
    class_sizes = dict(sorted({(row.label, row.class_size) for row in sampled_rows}))
    classes = list(class_sizes)
    return LabelledSample(
        sample_table["text"].combine_chunks().cast(pa.string()),
        np.array([classes.index(row.label) for row in sampled_rows], int),
        classes,
        np.array([*class_sizes.values()], int),
    )


def build_prediction_column(
    spark: SparkSession, predict_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Broadcast a fixed-size model and apply it to the ``text`` column, treating nulls as empty strings."""
    broadcast_model = broadcast_with_code(spark, predict_fn)

    @arrow_udf(return_type)
    def predict_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts.fill_null("")})], READ_BYTES
        )
        return pa.concat_arrays(
            [broadcast_model.value(batch["text"]) for batch in batches]
        )

    return predict_udf(make_valid_utf8(col("text").cast("string")))
