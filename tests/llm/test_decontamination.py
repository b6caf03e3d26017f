"""Tests for greedy string tiling and leak detection against a cubic-time brute-force reference."""

import random

import pytest

from kerbwatch.llm import decontamination, queries
from kerbwatch.llm.decontamination import MatchSettings, decontaminate, find_leaks
from kerbwatch.llm.tiling import find_greedy_tiles
from tests.llm.support import make_documents_df, random_text
from tests.support import column, data_folder, collect_by_key, read_rows


def brute_force_tiles(item, text, min_match):
    item, text, tiles = [*item, None], [*text, None], []

    def match_at(item_start, text_start):
        length = 0
        while (
            item[item_start + length] is not None
            and item[item_start + length] == text[text_start + length]
        ):
            length += 1
        return -length, item_start, text_start

    while True:
        neg_length, item_start, text_start = min(
            match_at(i, j) for i in range(len(item)) for j in range(len(text))
        )
        if -neg_length < min_match:
            return tiles
        item[item_start : item_start - neg_length] = text[
            text_start : text_start - neg_length
        ] = [None] * -neg_length
        tiles.append((item_start, text_start, -neg_length))


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("min_match", [1, 2, 4])
def test_greedy_tiles_match_brute_force(min_match):
    rng = random.Random(min_match)
    for _ in range(150):
        item, text = (
            rng.choices("aab" + extra, k=rng.randrange(40)) for extra in ("", "c")
        )
        assert find_greedy_tiles(item, text, min_match) == brute_force_tiles(
            item, text, min_match
        )


@pytest.mark.parametrize("most_cells", [1, decontamination.MOST_CELLS])
def test_leaks_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, most_cells
):
    monkeypatch.setattr(decontamination, "MOST_CELLS", most_cells)
    rng = random.Random(1)
    items = [[*"stock", *rng.choices("abcde", k=n)] for n in range(0, 24, 2)] + [
        ["a"],
        [],
    ]
    texts = [[*"stock"[: n % 7], *rng.choices("abcdef", k=n)] for n in range(60)]
    tilings = {
        (d, i): brute_force_tiles(item, text, 3)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    leaks = collect_by_key(
        find_leaks(docs, benchmark, MatchSettings(3, 0.5)), "doc_id", "item_id"
    )
    assert {
        pair: [tuple(tile.values()) for tile in row["tiles"]]
        for pair, row in leaks.items()
    } == {
        pair: tiles
        for pair, tiles in tilings.items()
        if 0 < len(items[pair[1]]) <= 2 * sum(n for *_, n in tiles)
    }


def test_decontaminate_detects_reordered_passages_and_handles_edge_cases(spark):
    rng = random.Random(2)
    sentences = [random_text(rng, 6) for _ in range(6)]
    reordered_text = " ".join(
        f"{sentence.upper()}! {random_text(rng, 30_000)}"
        for sentence in reversed(sentences)
    )
    rows = [
        (1, reordered_text),
        (2, " ".join(sentences[:3])),
        (3, " ".join(sentences[:2])),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs = make_documents_df(spark, [*rows, (None, "no id")])
    item = (7, ". ".join(sentences))
    clean_df = decontaminate(
        docs,
        make_benchmark_df(spark, [item, item, (8, None), (9, ""), (None, rows[2][1])]),
    )
    assert (
        sorted(column(clean_df, "doc_id")) == [3, 4, 5]
        and clean_df.columns == docs.columns
    )


def test_empty_inputs_produce_no_leaks(spark):
    rows = [(1, "one two three four five")]
    assert find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()


def test_query_flags_every_document_containing_a_benchmark_item(spark):
    folder = data_folder("sf0.01")
    results = collect_by_key(queries.decontamination(spark, folder), "doc_id")
    items = read_rows(folder, "benchmark")
    docs = read_rows(folder, "documents")
    exact_matches = [
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    ]
    assert exact_matches and all(
        item_id in results[doc_id]["item_ids"] for doc_id, item_id in exact_matches
    )
    assert (
        len(results)
        == len(docs)
        > 20 * sum(row["contaminated"] for row in results.values())
    )
