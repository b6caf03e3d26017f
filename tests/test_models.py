"""Tests for model features, holdout metrics, persistence and scoring."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from kerbwatch.models import binning, training
from kerbwatch.models.inputs import OUTCOME_COLUMNS, InputSpec, fit_inputs
from kerbwatch.queries import learning
from kerbwatch.settings import (
    BoostingSettings,
    ForestSettings,
    SearchSettings,
    TrainingSettings,
)
from kerbwatch.sources.readers import read_table
from tests.support import (
    SMALL_MODEL_SETTINGS,
    column,
    data_folder,
    load_feature_matrix,
    read_rows,
    collect_rows,
    table,
)

PROBABILITY_COLUMNS = ("p_fatal", "p_serious", "p_slight")
SEVERITY_LABELS = ("Fatal", "Serious", "Slight")

SEARCH_RANGES = {
    "n_rounds": (100, 600),
    "max_depth": (3, 12),
    "learning_rate": (0.01, 0.3),
    "row_fraction": (0.5, 1),
    "input_fraction": (0.5, 1),
    "l1_penalty": (0.001, 10),
    "l2_penalty": (0.001, 10),
    "min_leaf_rows": (5, 100),
    "max_leaves": (15, 127),
}


@pytest.fixture(scope="module")
def examples(spark):
    return training.prepare_examples(load_feature_matrix(spark, data_folder("sf0.01")))


def test_inputs_are_selected_encoded_and_imputed(spark):
    columns = {
        "collision_index": list("abcde"),
        "label": [0, 1, 2, 2, 2],
        "fatal_casualty_count": [1, 0, 0, 0, 0],
        "road_type_label": list("vwxyz"),
        "collision_year": [2024] * 5,
        "season": ["Winter", None, "Autumn", "Spring", "Autumn"],
        "speed_limit": [20, None, 30, 70, 60],
        "latitude": [math.inf, 50.0, math.nan, 52.0, None],
        "road_type": [None, None, None, None, 6],
        "has_hgv": [0] * 5,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), list(columns))
    input_spec = fit_inputs(df)
    assert input_spec.encode(df).toArrow().to_pydict() == {
        "season": [2, 3, 0, 1, 0],
        "speed_limit": [20, 45, 30, 70, 60],
        "latitude": [51, 50, 51, 52, 51],
        "has_hgv": [0] * 5,
    }
    request_df = spark.createDataFrame(
        [(53.0, 9, 40)], "latitude double, extra int, speed_limit int"
    )
    assert column(input_spec.assemble(request_df), "inputs") == [[0, 40, 53, 0]]


def test_high_cardinality_string_column_is_encoded_and_saved(spark, tmp_path):
    df = spark.range(1002).selectExpr(
        "id", "if(id < 1001, format_string('street %04d', id), NULL) AS street"
    )
    fit_inputs(df.where("id <> 1000")).save(spark, str(tmp_path))
    encoded_df = InputSpec.load(spark, str(tmp_path)).encode(df)
    assert column(encoded_df.orderBy("id"), "street") == [*range(1000), 1000, 1000]


def test_boosted_model_is_independent_of_shard_count(examples, monkeypatch):
    models = []
    for shards in (1, 2, 4):
        monkeypatch.setattr(
            binning.BinnedRows, "shards", lambda *_, shards=shards: shards
        )
        settings = TrainingSettings(boosted=BoostingSettings(n_rounds=15))
        models.append(
            sorted(
                training.fit_model(
                    "boosted", examples.training, settings
                ).classifier.trees.collect()
            )
        )
    assert models[0] == models[1] == models[2]


def test_input_matrix_has_no_missing_values_or_target_leakage(spark, awkward_folder):
    matrix = (
        learning.model_input_matrix(spark, awkward_folder)
        .toPandas()
        .set_index("collision_index")
    )
    labelled_rows = [
        row
        for row in read_rows(awkward_folder, "collisions")
        if row["collision_severity"]
    ]
    assert len(matrix) == len(labelled_rows) and np.isfinite(matrix.to_numpy()).all()
    assert set(matrix) & set(OUTCOME_COLUMNS) == {"label"}
    median = np.median(
        [
            row["speed_limit"]
            for row in labelled_rows
            if row["speed_limit"] not in (None, -1)
        ]
    )
    for row in labelled_rows:
        raw_value = row["speed_limit"]
        assert matrix.speed_limit[row["collision_index"]] == (
            median if raw_value in (None, -1) else raw_value
        )


def test_logistic_regression_minimises_weighted_log_loss_with_l2_penalty(spark):
    rng = np.random.default_rng(0)
    inputs = rng.normal([0, 50], [0.3, 10], (200, 2))
    labels = np.digitize(3 * inputs[:, 0] + rng.normal(size=200), [-1.5, 0])
    df = spark.createDataFrame(
        zip(labels.tolist(), inputs.tolist()), "label int, inputs array<double>"
    )
    model = training.fit_model(
        "logistic", training.Examples(df.coalesce(2), None)
    ).classifier.model
    coefficients = model.coefficientMatrix.toArray()
    exp_logits = np.exp(inputs @ coefficients.T + model.interceptVector.toArray())
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(3)[labels]
    residuals *= (200 / 3 / np.bincount(labels))[labels, None]
    assert residuals.T @ (inputs - inputs.mean(axis=0)) + coefficients == pytest.approx(
        0, abs=0.05
    )


@pytest.mark.parametrize("labels", ["0, 1", "2"])
@pytest.mark.parametrize("family", ["logistic", "forest", "boosted"])
def test_classes_absent_from_training_are_not_predicted(examples, family, labels):
    subset = examples.where(f"label IN ({labels}) AND hash(collision_index) % 20 = 0")
    for row in collect_rows(
        training.fit_model(family, subset, SMALL_MODEL_SETTINGS).predict(subset.rows)
    ):
        assert sum(row[name] for name in PROBABILITY_COLUMNS) == pytest.approx(1)
        assert str(row["prediction"]) in labels


@pytest.mark.parametrize("family", ["forest", "boosted"])
def test_cross_validation_covers_every_row_once(examples, family):
    settings = TrainingSettings(
        forest=ForestSettings(n_trees=15), boosted=BoostingSettings(n_rounds=60)
    )
    folds = training.cross_validate(family, examples, settings).toPandas()
    assert list(folds.fold) == [0, 1, 2, 3, 4]
    assert set(folds.n_labelled) == {folds.n_test.sum()} == {examples.rows.count()}
    assert list(folds.cv_mean) == pytest.approx([folds.f1_weighted.mean()] * 5)
    assert list(folds.cv_std) == pytest.approx([folds.f1_weighted.std(ddof=0)] * 5)
    assert 0.6 < folds.cv_mean[0] < 0.8 and folds.cv_std[0] < 0.05


def test_search_reports_every_trial_and_refits_the_best(spark):
    settings = replace(SMALL_MODEL_SETTINGS, inputs_from_training_rows=True)
    trials = learning.boosting_parameter_search(
        spark, data_folder("sf0.001"), settings
    ).toPandas()
    assert sorted(trials.trial) == [0, 1, 2, 3] and trials.learning_rate.is_unique
    assert (
        trials.n_rounds.between(3, 6).all()
        and trials.l1_penalty.between(0.001, 10).all()
    )
    assert list(trials.cv_f1_macro[trials.is_best]) == [trials.cv_f1_macro.max()]
    assert list(trials.test_f1_macro.notna()) == list(trials.is_best)


def test_full_size_trials_stay_in_search_ranges_and_meet_macro_f1_threshold(spark):
    settings = TrainingSettings(search=SearchSettings(n_trials=2, rounds=(100, 120)))
    trials = learning.boosting_parameter_search(
        spark, data_folder("sf0.01"), settings
    ).toPandas()
    assert all(
        trials[name].between(*bounds).all() for name, bounds in SEARCH_RANGES.items()
    )
    assert trials.cv_f1_macro.max() >= 0.33 and trials.test_f1_macro.max() >= 0.33
