"""Pipeline tests using a corpus with one test case per stage, and an empty corpus."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from kerbwatch.llm.queries import read_table
from kerbwatch.staging import stage
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import collect_rows

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus(folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_the_expected_content(spark, tmp_path):
    rng = random.Random(1)
    item = random_text(rng, 30)
    footer = "\n".join(random_text(rng, 5) for _ in range(30))
    texts = {n: random_text(rng, 100) for n in range(100)}
    # The insult is made up for the test.
    texts |= {n: texts[n] + " zorblax" * 4 for n in range(20)}
    texts |= {n: f"{texts[n]}\n{footer}" for n in (20, 21)}
    texts |= {
        22: texts[20],
        31: texts[30] + " more",
        40: f"{texts[40]} {item}",
        50: None,
        51: "",
        52: "",
    }
    texts[53] = random_text(rng, 100_000)
    documents = [
        (n, text, None, None)
        for n, text in [*texts.items(), (60, texts[60]), (None, "no id")]
    ]
    labels = [(n, int(n < 20)) for n in range(3, 100)]
    folder = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, item)]
    )

    docs, remaining_ids = with_conflicting_columns(
        read_table(spark, folder, "documents")
    ), {*texts, None}
    for (name, step), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [range(20), (22, None), [31], [40], []],
        strict=True,
    ):
        columns, docs = docs.columns, stage(step(spark, docs, folder))
        rows = {row["doc_id"]: row for row in collect_rows(docs)}
        remaining_ids = remaining_ids - set(removed_ids)
        assert rows.keys() == remaining_ids and (
            name == "packing" or docs.columns == columns
        ), name
        if name == "line_dedup":
            assert rows[20]["text"] == texts[20]
            assert (
                rows[21]["n_chars"]
                == len(rows[21]["text"])
                < len(texts[21]) - len(footer) / 2
            )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
