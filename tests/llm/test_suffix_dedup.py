"""Tests for suffix-array deduplication against a brute-force, set-based reference."""

import hashlib
import random

import numpy as np
import pytest

from kerbwatch.llm import queries, suffix_dedup
from kerbwatch.llm.hashing import HASH_BASE, PrefixHashes
from kerbwatch.llm.suffix_dedup import remove_repeated_substrings
from kerbwatch.llm.suffix_sort import SuffixSorter
from tests.llm.support import brute_force_removal, make_documents_df, random_text
from tests.support import data_folder, collect_by_key, read_rows


def run_suffix_dedup(spark, rows, size):
    result = collect_by_key(
        remove_repeated_substrings(make_documents_df(spark, rows), size), "doc_id"
    )
    return {doc_id: (row["removed"], row["kept"]) for doc_id, row in result.items()}


def test_sorter_orders_suffixes_stably_within_buckets():
    data = np.random.default_rng(1).choice(np.array([0, 97, 255], np.uint8), 700)
    starts = np.arange(600)
    buckets = np.array([0, 1, 3, 40, 600])
    order = SuffixSorter(data, PrefixHashes().load(data)).sort(
        starts, np.full(600, 6), buckets
    )
    expected = sorted(
        range(600),
        key=lambda s: (np.searchsorted(buckets, s, "right"), bytes(data[s : s + 6])),
    )
    assert order.tolist() == expected


@pytest.mark.parametrize("base", [HASH_BASE, 1])
def test_sorter_handles_anagram_hash_collisions(base):
    data = np.random.default_rng(2).choice(np.array([1, 2], np.uint8), 400)
    substrings = [bytes(data[start : start + 8]) for start in range(390)]
    sorter = SuffixSorter(data, PrefixHashes(base).load(data))
    is_duplicate = sorter.repeats(np.arange(390), np.full(390, 8), np.array([0, 390]))
    assert is_duplicate.tolist() == [
        substring in substrings[:i] for i, substring in enumerate(substrings)
    ]


@pytest.mark.parametrize("size", [1, 9, 100])
@pytest.mark.parametrize("part_segments", [(3, 3), suffix_dedup.PART_SEGMENTS])
def test_removal_is_exact_whether_or_not_anchors_are_split(
    spark, monkeypatch, size, part_segments
):
    monkeypatch.setattr(suffix_dedup, "PART_SEGMENTS", part_segments)
    rng = random.Random(size)
    passage = random_text(rng, 60)
    texts = [
        None,
        "",
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "ab" * 300,
        "é\0" * 90,
        passage,
        passage,
    ]
    texts += [
        random_text(rng, n) + passage[n : 200 + 3 * n] + random_text(rng, 9)
        for n in range(40)
    ]
    texts += ["".join(rng.choices("xy", k=400)) for _ in range(5)]
    texts_by_id = dict(zip(rng.sample(range(-50, 50), len(texts)), texts))
    assert run_suffix_dedup(spark, texts_by_id.items(), size) == brute_force_removal(
        texts_by_id, size
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(random.Random(3), 40)[:120]
    result = run_suffix_dedup(spark, [(1, text[:60]), (2, text[60:]), (3, text)], 100)
    assert result[3] == ([], text.encode())


def test_long_texts_are_deduplicated_without_truncation(spark):
    long_text = random_text(random.Random(4), 200_000)
    texts = {
        1: long_text + long_text[5000:5300],
        2: "z" * 1_200_000,
        3: "new " + long_text[-150:],
    }
    assert run_suffix_dedup(spark, texts.items(), 100) == brute_force_removal(
        texts, 100
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = random_text(random.Random(5), 40)
    assert run_suffix_dedup(
        spark, [(1, text), (1, text), (1, None), (None, text)], 100
    ) == {1: ([], text.encode())}
    assert run_suffix_dedup(spark, [], 100) == {}


def test_query_reports_counts_and_digests(spark):
    folder = data_folder("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}
    expected = {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id].encode()),
            "n_removed": len(texts[doc_id].encode()) - len(retained_bytes),
            "n_spans": len(removed_spans),
            "kept_sha256": hashlib.sha256(retained_bytes).hexdigest(),
        }
        for doc_id, (removed_spans, retained_bytes) in brute_force_removal(
            texts, 100
        ).items()
    }
    assert collect_by_key(queries.suffix_dedup(spark, folder), "doc_id") == expected
