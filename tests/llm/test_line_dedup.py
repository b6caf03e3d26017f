"""Tests for content-defined chunking, and for line deduplication against a brute-force reference."""

import random
import re

import pytest

from kerbwatch.llm import queries
from kerbwatch.llm.line_dedup import (
    Chunking,
    remove_repeated_chunks,
    deduplicate_document_chunks,
)
from tests.llm.support import make_documents_df, random_text
from tests.support import data_folder, collect_by_key, read_rows


def random_lines(rng, n_lines):
    return "".join(random_text(rng, 4) + "\n" for _ in range(n_lines))


def brute_force_line_dedup(texts, min_lines=2):
    first_occurrence_ends, deduped_texts = {}, {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        non_blank_lines = [
            line for line in re.finditer(b"[^\n]+", data) if line[0].strip()
        ]
        starts, removal_mask = [
            *(line.start() for line in non_blank_lines),
            len(data),
        ], bytearray(len(data))
        for start, last_line, end in zip(
            starts, non_blank_lines[min_lines - 1 :], starts[min_lines:]
        ):
            if first_occurrence_ends.setdefault(
                data[start : last_line.end()], (doc_id, end)
            ) <= (doc_id, start):
                removal_mask[start:end] = b"\1" * (end - start)
        deduped_texts[doc_id] = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        ).decode()
    return deduped_texts


def texts_by_id(df):
    return {doc_id: row["text"] for doc_id, row in collect_by_key(df, "doc_id").items()}


@pytest.mark.parametrize(
    "chunking", [Chunking(), Chunking(window=3, min_lines=4, max_lines=8)]
)
def test_chunks_cover_text_respect_size_limits_and_are_shift_resistant(chunking):
    rng = random.Random(1)
    block = random_lines(rng, 300).encode()
    for text in (block, b"same\n" * 100):
        chunks = [text[start:end] for start, end, _ in chunking.chunks(text)]
        assert b"".join(chunks) == text
        assert all(
            chunking.min_lines <= chunk.count(b"\n") <= chunking.max_lines
            for chunk in chunks
        )
    baseline_chunks = [content for *_, content in chunking.chunks(block)]
    for shift in range(1, 9):
        shifted = random_lines(rng, shift).encode() + block + b"more\n" * shift
        assert set(baseline_chunks[4:-2]) <= {
            content for *_, content in chunking.chunks(shifted)
        }


@pytest.mark.usefixtures("either_join")
def test_keeps_only_first_occurrences(spark):
    rng = random.Random(2)
    block = random_lines(rng, 30)
    long_text = random_lines(rng, 40_000)
    texts = [
        None,
        "",
        "\n\n",
        "one line",
        "one line",
        "a\r\n\n b",
        "a\r\n\n b\n",
        "echo\n" * 99,
        long_text + block + block,
    ]
    texts += [
        random_lines(rng, n % 5) + block + random_lines(rng, n % 3) for n in range(30)
    ]
    corpus = dict(enumerate(texts))
    results = texts_by_id(
        remove_repeated_chunks(
            make_documents_df(spark, [*corpus.items(), (5, texts[5]), (None, block)])
        )
    )
    assert results == brute_force_line_dedup(corpus)
    assert [results[n] for n in (4, 5, 6)] == ["one line", texts[5], ""] and results[
        8
    ].startswith(long_text)
    assert sum(text.count(block.splitlines()[15]) for text in results.values()) == 1


@pytest.mark.parametrize(
    "chunking", [Chunking(), Chunking(window=3, min_lines=4, max_lines=8)]
)
def test_short_duplicate_blocks_between_unique_lines_are_fully_removed(spark, chunking):
    rng = random.Random(4)
    texts = ["echo\n" * 9]
    expected = ["echo\n" * chunking.min_lines]
    for size in (1, 2, 3, 4, 5, 6, 30):
        block = random_lines(rng, size)
        for copy_index in range(8):
            prefix = random_lines(rng, 1 + copy_index % 4)
            suffix = random_lines(rng, 1 + copy_index % 3)
            texts.append(prefix + block + suffix)
            expected.append(
                prefix + suffix
                if copy_index and size >= chunking.min_lines
                else texts[-1]
            )
    docs = make_documents_df(spark, enumerate(texts))
    for operator in (remove_repeated_chunks, deduplicate_document_chunks):
        assert texts_by_id(operator(docs, chunking)) == dict(enumerate(expected))


@pytest.mark.usefixtures("either_join")
def test_preserves_columns_and_drops_fully_duplicated_documents(spark):
    docs = make_documents_df(
        spark, [(1, "a\nb"), (2, "a\nb"), (3, None), (4, ""), (4, "")]
    )
    deduped_df = deduplicate_document_chunks(docs)
    assert deduped_df.columns == docs.columns and texts_by_id(deduped_df) == {
        1: "a\nb",
        3: None,
        4: "",
    }
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()


@pytest.mark.usefixtures("either_join")
def test_modified_rows_preserve_schema_and_non_text_values(spark):
    rng = random.Random(3)
    block = random_lines(rng, 30)
    texts = {doc_id: random_lines(rng, 5) + block for doc_id in range(3)}
    extra_columns = (
        "array(doc_id, NULL) AS kept",
        "timestamp'2024-03-01 12:00' AS has_text",
    )
    docs = make_documents_df(spark, texts.items()).selectExpr(
        *extra_columns, "text", "doc_id"
    )
    deduped_df = deduplicate_document_chunks(docs)
    expected = brute_force_line_dedup(texts)
    assert deduped_df.dtypes == docs.dtypes and expected[1] != texts[1]
    assert collect_by_key(deduped_df, "doc_id") == {
        n: row | {"text": expected[n]}
        for n, row in collect_by_key(docs, "doc_id").items()
    }


def test_query_returns_deduplicated_text_and_byte_counts(spark):
    folder = data_folder("sf0.01")
    results = collect_by_key(queries.line_dedup(spark, folder), "doc_id")
    expected = brute_force_line_dedup(
        {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}
    )
    assert {doc_id: row["text"] for doc_id, row in results.items()} == expected
    assert all(
        row["n_bytes"] - row["n_removed"] == len(row["text"].encode())
        for row in results.values()
    )
