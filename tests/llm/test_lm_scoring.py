"""Tests for context-mixing model normalisation, held-out performance and exact unigram scores."""

import math
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from kerbwatch.llm import context_mixing, lm_scoring, queries
from kerbwatch.llm.context_mixing import (
    END_OF_TEXT,
    MAX_ORDER,
    ORDERS,
    TEXT_BITS,
    BitCounts,
    iter_event_blocks,
)
from kerbwatch.llm.lm_scoring import fit_language_model
from kerbwatch.llm.words import tokenize_on_whitespace
from kerbwatch.session import create_small_dataframe
from kerbwatch.staging import Staging
from tests.llm.support import make_documents_df, random_text, tokenize
from tests.support import assert_same_rows, data_folder, collect_by_key, read_rows

UNIGRAM_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def assert_unigram_scores(actual, train_texts, texts):
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    total, expected = counts.total(), []
    for doc_id, text in texts.items():
        freqs = [counts[token] for token in [*tokenize(text), None]]
        score = math.fsum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in freqs
        )
        expected.append(
            dict(
                zip(
                    UNIGRAM_COLUMNS,
                    (doc_id, len(freqs), sum(n > 0 for n in freqs), total, score),
                )
            )
        )
    assert_same_rows(
        [{name: row[name] for name in UNIGRAM_COLUMNS} for row in actual.values()],
        expected,
    )


def events_by_text(texts):
    result = [[] for _ in texts]
    for events, offsets in iter_event_blocks(tokenize_on_whitespace(pa.array(texts))):
        for text_events, start, end in zip(result, offsets, offsets[1:]):
            text_events += events[start:end].tolist()
    return result


def get_event_costs(model, events):
    signed_events = events.view(np.int64).tolist()
    distinct_df = create_small_dataframe(
        model.events.sparkSession, zip(set(signed_events)), "event long"
    )
    with Staging(distinct_df.sparkSession) as staging:
        costs = dict(model.prices(distinct_df, staging).collect())
    return np.array([costs[event] for event in signed_events])


def iter_bit_contexts(text):
    data = (
        bytes([END_OF_TEXT] * MAX_ORDER)
        + " ".join(tokenize(text)).encode()
        + bytes([END_OF_TEXT])
    )
    for pos in range(MAX_ORDER, len(data)):
        contexts = [
            *(data[pos - order : pos] for order in ORDERS),
            data[MAX_ORDER:pos].split(b" ")[-1],
        ]
        for shift in reversed(range(8)):
            yield list(enumerate(contexts)), (data[pos] | 256) >> shift + 1, data[
                pos
            ] >> shift & 1


def test_scores_use_exact_context_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SHARD_EVENTS", 150)
    monkeypatch.setattr(lm_scoring, "COMMON_EVENTS", 400)
    rng = random.Random(3)
    texts = [
        random_text(rng, 8) + " " + random_text(rng, 8).replace(" ", "ing ")
        for _ in range(70)
    ] + ["\0a a 漢"]
    train_texts = texts[:60]
    model = fit_language_model(make_documents_df(spark, enumerate(train_texts)))
    actual = collect_by_key(
        model.score(make_documents_df(spark, enumerate(texts))), "doc_id"
    )
    counts = Counter(
        (c, prefix, bit)
        for text in train_texts
        for contexts, prefix, bit in iter_bit_contexts(text)
        for c in contexts
    )
    for doc_id, text in enumerate(texts):
        bits = list(iter_bit_contexts(text))
        outcome_counts = [
            [
                [counts[c, prefix, bit ^ flip] for c in contexts]
                for contexts, prefix, bit in bits
            ]
            for flip in (0, 1)
        ]
        _, prefixes, values = zip(*bits)
        exact = BitCounts(
            np.array(values),
            np.array(prefixes),
            *(np.array(matrix, np.float32).T for matrix in outcome_counts),
        )
        costs = model.mixer.prices(
            None, SimpleNamespace(bits_of=lambda _, exact=exact: exact)
        )
        assert actual[doc_id]["bits_per_byte"] == pytest.approx(costs.mean())


def test_events_encode_text_regardless_of_block_size_and_batching(monkeypatch):
    texts = ["", " The  é\tend\n", "x" * 70, "", random_text(random.Random(1), 30)]
    unbatched = [events_by_text([text])[0] for text in texts]
    decoded = [
        bytes(event >> 8 * MAX_ORDER & 255 for event in events) for events in unbatched
    ]
    assert decoded == [
        " ".join(tokenize(text)).encode() + bytes([END_OF_TEXT]) for text in texts
    ]
    for block_size in (3, 7, 64):
        monkeypatch.setattr(context_mixing, "BLOCK", block_size)
        assert events_by_text(texts) == unbatched


def test_word_contexts_cover_last_24_bytes_for_any_word_length():
    for stem in ("", "y" * 40):
        for length in range(24):
            events_a, events_b = events_by_text(
                [stem + letter + "x" * length for letter in "ab"]
            )
            assert events_a[-1] >> TEXT_BITS != events_b[-1] >> TEXT_BITS, (
                stem,
                length,
            )


def test_model_is_normalised_captures_word_order_and_handles_edge_cases(
    spark, monkeypatch
):
    for name, value in {
        "COMMON_WORDS": 50,
        "SORT_EVENTS": 99,
        "HELD_EVENTS": 99,
        "SHARD_EVENTS": 3000,
    }.items():
        monkeypatch.setattr(lm_scoring, name, value)
    rng = random.Random(2)
    phrase = random_text(rng, 30)
    train_texts = [
        None,
        "",
        "W" * 99,
        *(f"{phrase} {random_text(rng, 20)}" for _ in range(60)),
    ]
    model = fit_language_model(
        make_documents_df(
            spark, [*enumerate(train_texts), (2, train_texts[2]), (None, "no id")]
        )
    )
    reversed_phrase = " ".join(reversed(phrase.split()))
    texts = dict(
        enumerate(
            [
                None,
                "",
                phrase,
                reversed_phrase,
                "w" * 99,
                "\0 漢",
                random_text(rng, 150_000),
            ]
        )
    )
    actual = collect_by_key(
        model.score(make_documents_df(spark, [*texts.items(), (2, phrase)])), "doc_id"
    )
    assert_unigram_scores(actual, train_texts, texts)
    assert (
        actual[0]["score"] == actual[1]["score"] < 0
        and actual[2]["score"] > actual[3]["score"]
    )

    for doc_id in (2, 5):
        [events] = np.array(events_by_text([texts[doc_id]]), np.uint64)
        costs = get_event_costs(model, events)
        assert actual[doc_id]["score"] == pytest.approx(-costs.sum() * math.log10(2))
        assert actual[doc_id]["bits_per_byte"] == pytest.approx(costs.mean())
        all_byte_events = events[-2] ^ np.arange(256, dtype=np.uint64) << 8 * MAX_ORDER
        assert (2 ** -get_event_costs(model, all_byte_events)).sum() == pytest.approx(1)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    model = fit_language_model(make_documents_df(spark, []))
    actual = collect_by_key(
        model.score(make_documents_df(spark, [(1, "a b")])), "doc_id"
    )
    assert_unigram_scores(actual, [], {1: "a b"})
    assert (
        actual[1]["bits_per_byte"] == 8
        and model.score(make_documents_df(spark, [])).isEmpty()
    )


def test_query_beats_zlib_on_one_seventh_holdout(spark):
    folder = data_folder("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}
    actual = collect_by_key(queries.lm_scoring(spark, folder), "doc_id")
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == held_out
    assert_unigram_scores(
        actual, [texts[doc_id] for doc_id in texts.keys() - held_out], texts
    )
    bits = -sum(actual[doc_id]["score"] for doc_id in held_out) / math.log10(2)
    held_out_text = " ".join(
        word for doc_id in held_out for word in tokenize(texts[doc_id])
    )
    assert bits < 0.85 * 8 * len(zlib.compress(held_out_text.encode(), 9))


def test_scoring_computes_costs_only_for_unseen_events(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON_EVENTS", 0)
    texts = ["one two three", "two ten ten ten"]
    requested_events = []
    original_prices = lm_scoring.LanguageModel.prices

    def prices_spy(model, events, staging):
        requested_events.extend(row.event % 2**64 for row in events.collect())
        return original_prices(model, events, staging)

    monkeypatch.setattr(lm_scoring.LanguageModel, "prices", prices_spy)
    model = fit_language_model(make_documents_df(spark, [(0, texts[0])]))
    actual = collect_by_key(
        model.score(make_documents_df(spark, enumerate(texts))), "doc_id"
    )
    train_events, held_out_events = events_by_text(texts)
    assert sorted(requested_events) == sorted({*held_out_events} - {*train_events})
    assert actual[1]["bits_per_byte"] == pytest.approx(
        get_event_costs(model, np.array(held_out_events, np.uint64)).mean()
    )


def test_event_cost_table_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(context_mixing, "SLOTS_PER_PRICE", 0)
    events = np.arange(200, dtype=np.uint64)
    costs = context_mixing.EventCostTable(
        events[1::2], events[1::2].astype(np.float32)
    ).of(events)
    assert (costs[1::2] == events[1::2]).all() and np.isnan(costs[::2]).all()
