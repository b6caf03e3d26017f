"""Tests for the parity-sketch Jaccard join against an all-pairs brute-force reference."""

import random
from fractions import Fraction

import numpy as np
import pytest

from kerbwatch.llm import jaccard_join, queries
from kerbwatch.llm.components import connected_components
from kerbwatch.llm.jaccard_join import find_near_duplicate_groups
from kerbwatch.llm.parity_sketch import ParitySketcher, size_band
from kerbwatch.session import create_small_dataframe
from tests.llm.support import brute_force_components, make_documents_df, random_text
from tests.support import data_folder, collect_by_key, read_rows


def collect_components(df):
    return {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in collect_by_key(df, "doc_id").items()
    }


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_text(
            rng, rng.randint(1, 2)
        ).split()
    return " ".join(words)


def test_hamming_distance_never_exceeds_the_symmetric_difference():
    rng = np.random.default_rng(1)
    sketcher = ParitySketcher(3, Fraction(4, 5))
    for difference in range(0, 200, 10):
        shingles = rng.integers(2**64, size=300, dtype=np.uint64)
        left, right = (
            sketcher.sketch(subset, size_band(300))
            for subset in (shingles, shingles[difference:])
        )
        assert 0.8 * difference <= np.bitwise_count(left ^ right).sum() <= difference


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
@pytest.mark.parametrize("cell_bytes", [(6000, 6000), jaccard_join.CELL_BYTES])
def test_groups_match_brute_force_with_and_without_cell_splitting(
    spark, monkeypatch, size, threshold, cell_bytes
):
    monkeypatch.setattr(jaccard_join, "CELL_BYTES", cell_bytes)
    rng = random.Random(size)
    frequent_text = random_text(rng, 90)
    boilerplate = random_text(rng, 60)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "É",
        "é",
        "a b",
        "a\vb",
        "a b",
        "la " * 50,
        "la " * 9,
    ]
    texts += [frequent_text] * 25 + [
        apply_random_edits(rng, frequent_text, rng.randint(1, 4)) for _ in range(70)
    ]
    texts += [f"{boilerplate} {random_text(rng, n)}" for n in range(40)]
    for n_words in range(4, 200, 9):
        texts.append(random_text(rng, n_words))
        for _ in range(4):
            texts.append(
                apply_random_edits(rng, texts[-1], rng.randint(1, 1 + n_words // 50))
            )
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = find_near_duplicate_groups(
        make_documents_df(spark, corpus.items()), size, float(threshold)
    )
    assert collect_components(result) == brute_force_components(corpus, size, threshold)


def test_similarity_equal_to_threshold_matches_across_band_boundaries(spark):
    texts = {}
    for size in range(10, 400, 10):
        for base_id, n_removed in ((size, size // 10), (size + 5, size // 10 + 1)):
            words = [f"{base_id}-{position}" for position in range(size)]
            texts |= {
                base_id: " ".join(words),
                base_id + 1: " ".join(words[n_removed:]),
            }
    groups = collect_components(
        find_near_duplicate_groups(make_documents_df(spark, texts.items()), 1, 0.9)
    )
    assert {
        doc_id for doc_id, (_, component) in groups.items() if component != doc_id
    } == {*range(11, 400, 10)}


def test_handles_long_texts_duplicate_rows_null_ids_and_empty_input(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 200_000)
    texts = {
        1: long_text,
        2: apply_random_edits(rng, long_text, 50),
        3: long_text[: len(long_text) // 2],
    }
    rows = [*texts.items(), (3, texts[3]), (None, "no id")]
    assert collect_components(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == brute_force_components(texts, 5, "0.8")
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_connected_components_handles_chains_stars_and_degenerate_edges(
    spark, as_if_large
):
    chain = random.Random(3).sample(range(100, 120), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 50) for leaf in range(10, 40)),
        (7, 7),
        (8, None),
        (10, 50),
    ]
    components = dict(
        connected_components(
            create_small_dataframe(spark, edges, "one long, other long")
        ).collect()
    )
    assert components == dict.fromkeys(range(101, 120), 100) | dict.fromkeys(
        [*range(11, 40), 50], 10
    )


def test_query_groups_by_three_word_shingles_at_90_percent_similarity(spark):
    folder = data_folder("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}
    assert collect_components(
        queries.jaccard_join(spark, folder)
    ) == brute_force_components(texts, 3, "0.9")
