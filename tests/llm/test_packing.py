"""Tests for parity with the reference tokenizer, packing plans and lossless round trips."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kerbwatch.llm import queries
from kerbwatch.llm.packing import assemble_sequences, pack_pieces
from kerbwatch.llm.patterns import (
    pack_best_fit_decreasing,
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_packing,
)
from kerbwatch.llm.tokens import (
    WordCachingTokenizer,
    tokenize_into_pieces,
    default_tokenizer_file,
)
from kerbwatch.session import create_small_dataframe
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import data_folder, collect_by_key, read_rows, collect_rows

FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r\x0b\x1c\0\x85\xa0\u2003\u3000é漢😀'<.1",
    "the",
    "'s",
    "Ab",
    "<|endoftext|>",
]


def reference_token_ids(texts, tokenizer_file=None):
    tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_word_caching_tokenizer_matches_reference(name):
    rng = random.Random(1)
    tokenizer_file = default_tokenizer_file().replace("byte_bpe_50k", name)
    tokenizer = WordCachingTokenizer(Tokenizer.from_file(tokenizer_file).to_str())
    for n_texts in (1500, 1500, 1):
        texts = ["".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(n_texts)]
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == reference_token_ids(texts, tokenizer_file)


@pytest.mark.parametrize("seed", range(6))
def test_pattern_counts_are_optimal_and_plan_assigns_each_piece_once(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(
        0, rng.integers(10 ** (1 + 2 * seed), size=30) * (rng.random(30) < 0.7)
    )
    patterns = enumerate_full_patterns(histogram)
    triples = combinations_with_replacement([*np.flatnonzero(histogram)[::-1], 0], 3)
    assert sorted(map(tuple, patterns)) == sorted(
        triple for triple in triples if sum(triple) == 30
    )

    used_patterns, counts = fit_pattern_counts(patterns, histogram)
    residual = (
        histogram - np.bincount(used_patterns.ravel(), counts.repeat(3), 31)
    ) * (np.arange(31) > 0)
    tolerance = 2e-3 + 2e-9 * histogram.max()
    assert counts.min() >= 0 and residual[patterns].sum(axis=1).max() < tolerance
    assert abs(residual[used_patterns].sum(axis=1)).max() < tolerance

    plan = plan_packing(histogram)
    assert max(map(sum, plan)) <= 30
    assert (
        sum(np.bincount(pattern, minlength=31) * n for pattern, n in plan.items())
        == histogram
    ).all()


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert plan_packing(histogram) == {(4, 3, 3): 600}
    assert pack_best_fit_decreasing(histogram).total() == 700


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "a" + " a" * 62,
        "a" + " a" * 63,
        random_text(rng, 50_000),
        *["same"] * 60,
    ]
    texts += [random_text(rng, n) for n in range(60)]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, [*enumerate(texts), (5, "same"), (None, "no id")]),
        64,
        end_id=2,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64)
    rows = collect_rows(packed_df.orderBy("doc_id", "piece"))
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id")
    assert_gapless(rows, 64)
    restored = defaultdict(list)
    for row in rows:
        assert row["start"] == len(restored[row["doc_id"]]) and (
            row["piece"] == 0 or row["length"] == 64
        )
        ids = np.frombuffer(sequences[row["sequence_id"]]["ids"], "<u4")
        restored[row["doc_id"]] += ids[
            row["offset"] : row["offset"] + row["length"]
        ].tolist()
    assert restored == {
        doc_id: [*ids, 2] for doc_id, ids in enumerate(reference_token_ids(texts))
    }


def test_packing_accepts_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, []), 8, end_id=2), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            create_small_dataframe(
                spark, [(1, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_query_has_under_one_percent_padding_and_correct_checksums(spark):
    folder = data_folder("sf0.01")
    docs = read_rows(folder, "documents")
    pieces = collect_rows(queries.sequence_packing(spark, folder))
    ids_by_doc = {
        row["doc_id"]: np.array([*ids, 2], "<u4")
        for row, ids in zip(docs, reference_token_ids(r["text"] for r in docs))
    }
    sequence_lengths = assert_gapless(pieces, 1024)
    assert (
        sequence_lengths.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
