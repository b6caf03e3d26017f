"""Tests for language identification and toxicity scoring: held-out accuracy, label leakage and edge cases."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from kerbwatch.llm import queries
from kerbwatch.llm.classifying import draw_balanced_sample
from kerbwatch.llm.language_id import fit_language_identifier
from kerbwatch.llm.subwords import SubwordSettings, build_subword_bags, train
from kerbwatch.llm.toxicity import TOXICITY_SETTINGS, fit_toxicity_scorer
from kerbwatch.session import create_small_dataframe
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import column, data_folder, collect_by_key, read_rows, collect_rows

ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "ijklmñé"}

# These insults and their misspellings are made up for the test.
INSULTS = ("zorblax", "quuxwit", "vrystix")
MISSPELT_INSULTS = ("ZORBLAXX", "zorblaks", "quuxwitt", "vrystyx")


def make_language_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, toxic int")
    )


def test_logits_are_a_linear_map_of_the_mean_subword_embedding():
    rng = random.Random(1)
    settings = SubwordSettings((2, 3), bucket_bits=12)
    texts = pa.array(
        [random_text(rng, 20, alphabet) for alphabet in [*ALPHABETS.values()] * 4]
        + ["", "x" * 999]
    )
    model = train(texts, np.arange(len(texts)) % 3, 3, settings)
    means = np.array(
        [
            bag.shares @ model.embeddings[bag.buckets]
            for bag in build_subword_bags(texts, settings)
        ]
    )
    assert model.read(texts).logits == pytest.approx(
        means @ model.weights + model.bias, abs=1e-4
    )
    # Six features: the full token <né> and the n-grams <n, né, é>, <né and né>
    assert build_subword_bags(pa.array(["Né, NÉ!"]), settings)[
        0
    ].shares == pytest.approx([1 / 6] * 6)


def test_sample_is_balanced_and_within_document_and_byte_limits(spark):
    texts = create_small_dataframe(
        spark,
        [(n, "x" * (10_000 if n == 1 else 10)) for n in range(100)],
        "doc_id long, text string",
    )
    labels = create_small_dataframe(
        spark,
        [*((n, int(n < 6)) for n in range(100)), (0, 0), (2, 1)],
        "doc_id long, label int",
    )
    sample = draw_balanced_sample(
        texts, labels, replace(TOXICITY_SETTINGS, sample_documents=12, sample_bytes=500)
    )
    assert np.bincount(sample.labels).tolist() == [
        7,
        4,
    ] and sample.class_sizes.tolist() == [94, 5]
    assert sample.texts.to_pylist() == ["x" * 10] * 11


def test_language_id_handles_edge_cases_and_rejects_unknown_languages(spark):
    rng = random.Random(2)
    train_rows = [
        (n, random_text(rng, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 30)
    ]
    identifier = fit_language_identifier(
        make_language_df(
            spark,
            [
                *train_rows,
                train_rows[0],
                (200, None, "zz"),
                (201, "abc", None),
                (None, "abc", "zz"),
            ],
        )
    )
    texts = [
        None,
        "",
        "12 + 3 = 15 ☃",
        random_text(rng, 30, "абвгдеж"),
        random_text(rng, 30, ALPHABETS["cc"]),
    ]
    texts.append(
        random_text(rng, 2000, ALPHABETS["aa"])
        + " "
        + random_text(rng, 300_000, ALPHABETS["bb"])
    )
    test_df = make_language_df(
        spark, [(n, text, "aa") for n, text in enumerate(texts)] + [(4, texts[4], None)]
    )
    results = collect_rows(identifier.identify(test_df).drop("text").orderBy("doc_id"))
    assert [row["rejected"] for row in results] == [True] * 4 + [False] * 3
    assert [(row["lang_pred"], row["score"]) for row in results[:3]] == [
        ("und", 0.0)
    ] * 3
    assert results[3]["lang_pred"] in ALPHABETS
    assert [row["lang_pred"] for row in results[4:]] == ["cc", "cc", "bb"] and results[
        4
    ]["score"] == results[5]["score"]


def test_toxicity_is_detected_in_misspellings_and_at_end_of_long_texts(spark):
    rng = random.Random(3)

    def make_text(insults, n_words=40):
        return " ".join([random_text(rng, n_words), *insults])

    train_rows = [
        (n, make_text(rng.choices(INSULTS, k=2) if n % 5 == 0 else ()))
        for n in range(200)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
        (2, 7),
    ]
    scorer = fit_toxicity_scorer(
        make_documents_df(spark, [*train_rows, train_rows[0]]),
        make_labels_df(spark, labels),
    )
    toxic_texts = [
        *(make_text([word] * 3) for word in MISSPELT_INSULTS),
        make_text(INSULTS * 4000, 200_000),
    ]
    test_df = make_documents_df(
        spark,
        enumerate(
            [None, "", "!?", make_text(()), make_text((), 200_000), *toxic_texts]
        ),
    )
    scored = collect_rows(
        scorer.score(test_df).select("doc_id", "score", "predicted").orderBy("doc_id")
    )
    assert [row["predicted"] for row in scored] == [0] * 5 + [1] * 5
    assert scored[0]["score"] == scored[1]["score"] > 0
    assert sorted(column(scorer.keep_clean(test_df).select("doc_id"), "doc_id")) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_empty_training_set_predicts_undetermined_and_non_toxic(spark):
    empty_df = make_language_df(spark, [])
    test_df = make_documents_df(spark, [(1, "some text")])
    identifier = fit_language_identifier(empty_df)
    scorer = fit_toxicity_scorer(empty_df, make_labels_df(spark, []))
    assert identifier.identify(test_df).select(
        "lang_pred", "score", "rejected"
    ).first() == ("und", 0.0, True)
    assert scorer.score(test_df).first().score < 1e-9
    assert (
        collect_rows(identifier.identify(empty_df))
        == collect_rows(scorer.score(empty_df))
        == []
    )


def test_language_query_is_accurate_and_calibrated_on_held_out_documents(spark):
    folder = data_folder("sf0.01")
    results = collect_by_key(queries.language_id(spark, folder), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in results.items()
    )
    joined = (results[row["doc_id"]] | row for row in read_rows(folder, "documents"))
    held_out = [row for row in joined if row["held_out"]]
    accuracy = np.mean([row["lang_pred"] == row["lang"] for row in held_out])
    assert accuracy > 0.98 and np.mean([row["rejected"] for row in held_out]) < 0.05
    assert np.mean([row["score"] for row in held_out]) == pytest.approx(
        accuracy, abs=0.02
    )


def test_toxicity_query_has_high_recall_and_precision_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    results = collect_by_key(queries.toxicity(spark, folder), "doc_id")
    held_out = [
        row for row in read_rows(folder, "labels") if results[row["doc_id"]]["held_out"]
    ]
    actual, predicted = np.array(
        [(row["toxic"], results[row["doc_id"]]["predicted"]) for row in held_out]
    ).T
    assert predicted[actual == 1].mean() > 0.88 and actual[predicted == 1].mean() > 0.9
