"""Remove byte ranges from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.types import StructType

from kerbwatch.llm.batches import (
    Batches,
    binary_array,
    byte_view,
    list_array,
    list_view,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_batches_by_bytes,
)
from kerbwatch.operators.joins import shuffled
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPAN_REMOVAL_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each document."""
    order = np.argsort(starts)
    doc_indices = doc_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return (
        doc_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )


def _cut(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        data, offsets = byte_view(batch["text"])
        spans, span_offsets = list_view(batch["spans"])
        doc_indices = offsets_to_parent_indices(span_offsets)
        doc_indices, starts, ends = _merge_spans(
            doc_indices,
            *(
                spans.field(bound).to_numpy() + offsets[doc_indices]
                for bound in ("start", "end")
            )
        )
        run_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - offsets[doc_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in batch.column_names
                    if name not in ("text", "spans")
                },
                "n_bytes": np.diff(offsets),
                "removed": list_array(removed_spans, span_offsets),
                "kept": binary_array(
                    kept_bytes, offsets - sizes_to_offsets(ends - starts)[span_offsets]
                ),
            }
        )


def attach_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Collect each document's spans into a ``spans`` array and join it to ``texts`` on ``doc_id``.

    The number of spans per document must be bounded by the length of its text.
    """
    span_struct = struct(*spans.drop("doc_id").columns)
    spans_by_doc = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(span_struct).alias("spans"))
    )
    return texts.join(shuffled(spans_by_doc), "doc_id", how)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the non-empty byte ranges ``(doc_id, start, end)``, which may overlap, from their texts.

    Returns every row of ``texts`` with ``text`` dropped and three columns appended: the original size
    ``n_bytes``, the merged and sorted ``removed`` ranges, and the ``kept`` bytes.
    """
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(SPAN_REMOVAL_SCHEMA)]
    )
    return attach_spans(
        texts, spans.select("doc_id", "start", "end"), "left"
    ).mapInArrow(_cut, schema)
