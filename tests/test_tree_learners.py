"""Test the distributed random forest and gradient boosting against single-machine references and on held-out data."""

import numpy as np
import pytest

from kerbwatch.models import binning, boosting, ensemble, forest
from kerbwatch.models.binning import BinnedRows
from kerbwatch.models.boosting import BoostingFit, boost, fit_boosted
from kerbwatch.models.forest import fit_forest
from kerbwatch.session import materialize
from kerbwatch.settings import BoostingSettings, ForestSettings
from kerbwatch.staging import stage
from tests.support import column

N_ROWS = 1200


def make_training_data(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate data with a two-feature interaction, 10% label noise, a constant feature and an irrelevant one."""
    rng = np.random.default_rng(seed)
    cardinalities = (12, 30, 2, 1, 5)
    inputs = np.column_stack(
        [rng.integers(size, size=N_ROWS) for size in cardinalities]
    ).astype(float)
    labels = np.where(
        inputs[:, 0] > 10, 0, 1 + ((inputs[:, 1] > 9) ^ (inputs[:, 2] > 0))
    )
    return inputs, np.where(
        rng.random(N_ROWS) < 0.1, rng.integers(3, size=N_ROWS), labels
    )


INPUTS, LABELS = make_training_data(0)
WEIGHTS = (N_ROWS / 3 / np.bincount(LABELS))[LABELS]


def make_training_df(spark, inputs, labels):
    rows = [
        (f"{n:05d}", int(y), n % 3, x.tolist())
        for n, (x, y) in enumerate(zip(inputs, labels))
    ]
    schema = "collision_index string, label int, fold int, inputs array<double>"
    return materialize(spark.createDataFrame(rows, schema))


def probabilities(model, rows) -> np.ndarray:
    return np.array(
        column(
            model.add_probabilities(rows).orderBy("collision_index"), "probabilities"
        )
    )


def unpack_trees(model) -> list[np.ndarray]:
    return [
        np.frombuffer(row.nodes, model.node_type)
        for row in sorted(model.trees.collect())
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, INPUTS, LABELS)


@pytest.fixture(scope="module")
def data(rows):
    """Yield the binned rows in at least four shards, so that no task sees the full dataset."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(binning, "MAX_TASK_ROWS", N_ROWS // 4)
        yield BinnedRows(rows, INPUTS.shape[1], seed=42)


def softmax(margins: np.ndarray) -> np.ndarray:
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)


def gradients(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    probs = softmax(margins)
    weights = WEIGHTS[:, None]
    return (probs - np.eye(3)[LABELS]) * weights, 1.5 * probs * (1 - probs) * weights


def fit_reference_booster(
    settings: BoostingSettings,
) -> tuple[list[list[tuple]], np.ndarray]:
    """Run sequential boosting on unbinned inputs; return each tree's ordered (leaf, feature, threshold) splits and the margins."""

    def regularized_grad(mask):
        return np.sign(grad[mask].sum(axis=0)) * np.maximum(
            abs(grad[mask].sum(axis=0)) - settings.l1_penalty, 0
        )

    def leaf_score(mask):
        return (regularized_grad(mask) ** 2).sum() / (
            hess[mask].sum() / 3 + settings.l2_penalty
        )

    margins, trees = np.zeros((N_ROWS, 3)), []
    for _ in range(settings.n_rounds):
        (grad, hess), leaf_masks, depths, splits = (
            gradients(margins),
            [np.ones(N_ROWS, bool)],
            [0],
            [],
        )
        while len(leaf_masks) < settings.max_leaves:
            gains = {
                (leaf, feature, threshold): leaf_score(mask & (values <= threshold))
                + leaf_score(mask & (values > threshold))
                - leaf_score(mask)
                for leaf, mask in enumerate(leaf_masks)
                for feature, values in enumerate(INPUTS.T)
                for threshold in np.unique(values)
                if depths[leaf] < settings.max_depth
                and settings.min_leaf_rows
                <= (values[mask] <= threshold).sum()
                <= mask.sum() - settings.min_leaf_rows
            }
            if max(gains.values(), default=0) <= 1e-6:
                break
            splits.append(max(gains, key=gains.get))
            leaf, feature, threshold = splits[-1]
            leaf_masks.append(leaf_masks[leaf] & (INPUTS[:, feature] > threshold))
            leaf_masks[leaf], depths[leaf] = (
                leaf_masks[leaf] & ~leaf_masks[-1],
                depths[leaf] + 1,
            )
            depths.append(depths[leaf])
        for mask in leaf_masks:
            margins[mask] -= (
                settings.learning_rate
                * regularized_grad(mask)
                / (hess[mask].sum(axis=0) + settings.l2_penalty)
            )
        trees.append(splits)
    return trees, margins


def extract_splits(tree: np.ndarray, edges) -> list[tuple]:
    splits = tree[tree["gain"] > 0]
    return [
        (leaf, feature, edges[feature][bin_index])
        for leaf, feature, bin_index in splits[["source", "input", "threshold"]]
    ]


def test_boosting_without_lag_matches_sequential_reference(data, rows, monkeypatch):
    monkeypatch.setattr(boosting, "STORE_PASSES", 8)
    monkeypatch.setattr(boosting, "CHECKPOINT_PASSES", 16)
    settings = BoostingSettings(
        7, 4, 0.3, 1.0, 1.0, l1_penalty=2, l2_penalty=5, max_leaves=6, max_lag=0
    )
    model, (trees, margins) = fit_boosted(data, settings), fit_reference_booster(
        settings
    )
    assert [extract_splits(tree, data.edges) for tree in unpack_trees(model)] == trees
    assert probabilities(model, rows) == pytest.approx(softmax(margins), abs=1e-4)


def test_boosting_with_lag_takes_newton_steps_on_current_gradients(data):
    settings = BoostingSettings(
        22, 3, 0.1, 1.0, 1.0, l1_penalty=0, l2_penalty=5, max_leaves=6
    )
    margins = np.zeros((N_ROWS, 3))
    for tree in unpack_trees(fit_boosted(data, settings)):
        leaf_ids, (grad, hess) = np.zeros(N_ROWS, int), gradients(margins)
        for new_leaf, (leaf, feature, threshold) in enumerate(
            extract_splits(tree, data.edges), start=1
        ):
            leaf_ids[(leaf_ids == leaf) & (INPUTS[:, feature] > threshold)] = new_leaf
        assert (
            leaf_ids.max() > 0 and np.bincount(leaf_ids).min() >= settings.min_leaf_rows
        )
        for leaf, mask in enumerate(leaf_ids == np.arange(6)[:, None]):
            step = -0.1 * grad[mask].sum(axis=0) / (hess[mask].sum(axis=0) + 5)
            assert tree["value"][leaf] == pytest.approx(step, abs=2e-5)
        margins += tree["value"][leaf_ids]


def test_batched_fit_matches_standalone_fit(data, monkeypatch):
    monkeypatch.setattr(binning, "FAN_IN", 2)
    small_settings = BoostingSettings(3, 2, max_leaves=4)
    large_settings = BoostingSettings(4, 3, max_leaves=7)
    batched_fits = [BoostingFit(small_settings, 0), BoostingFit(large_settings, 1)]
    standalone_fit = BoostingFit(large_settings, 1)
    boost(data, batched_fits)
    boost(data, [standalone_fit])
    assert (batched_fits[1].trees == standalone_fit.trees).all()
    assert (batched_fits[1].outcomes == standalone_fit.outcomes).all()
    assert (standalone_fit.outcomes.sum(axis=1) == np.bincount(LABELS[1::3])).all()


def test_boosting_recovers_from_cache_loss(data, monkeypatch):
    monkeypatch.setattr(boosting, "STORE_PASSES", 2)
    monkeypatch.setattr(boosting, "CHECKPOINT_PASSES", 4)
    baseline_fit = BoostingFit(BoostingSettings(20, 2))
    recovered_fit = BoostingFit(BoostingSettings(20, 2))
    boost(data, [baseline_fit])

    def sum_and_decide_after_cache_loss(*args):
        for cached_rdd in data.spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return binning.sum_and_decide(*args)

    monkeypatch.setattr(boosting, "sum_and_decide", sum_and_decide_after_cache_loss)
    boost(data, [recovered_fit])
    assert (recovered_fit.trees == baseline_fit.trees).all()


def test_held_out_labels_do_not_leak_into_training(spark, data):
    corrupted_labels = np.where(np.arange(N_ROWS) % 3 == 1, 0, LABELS)
    settings = BoostingSettings(4, 3)
    baseline_fit = BoostingFit(settings, 1)
    corrupted_fit = BoostingFit(settings, 1)
    boost(data, [baseline_fit])
    boost(
        BinnedRows(
            make_training_df(spark, INPUTS, corrupted_labels), INPUTS.shape[1], 42
        ),
        [corrupted_fit],
    )
    assert baseline_fit.trees["value"] == pytest.approx(
        corrupted_fit.trees["value"], abs=1e-6
    )


def test_forest_nodes_use_best_split_for_bootstrap_sample(data):
    settings = ForestSettings(n_trees=4, max_depth=7, min_leaf_rows=5)
    [block] = binning.coalesce_blocks(data.blocks.collect(), N_ROWS)
    samples = forest.POISSON_THRESHOLDS.searchsorted(
        block.uniforms(binning.generate_odd_salts(42, settings.n_trees))
    )

    def purity(weights):
        return (weights.sum(axis=0) ** 2).sum() / weights.sum()

    def check_subtree(nodes, node, bins, weights, depth):
        assert len(weights) >= 5 and depth <= 7
        if node:
            assert nodes["shares"][node] == pytest.approx(
                weights.sum(axis=0) / weights.sum(), abs=1e-6
            )
        if first_child := nodes["left"][node]:
            values = bins[nodes["input"][node]]
            left_masks = [values <= threshold for threshold in np.unique(values)]
            gains = [
                purity(weights[left]) + purity(weights[~left]) - purity(weights)
                for left in left_masks
                if min(left.sum(), (~left).sum()) >= 5
            ]
            assert nodes["gain"][node] == pytest.approx(max(gains), rel=1e-5)
            left = values <= nodes["threshold"][node]
            for child, mask in enumerate((left, ~left), start=first_child):
                check_subtree(nodes, child, bins[:, mask], weights[mask], depth + 1)

    for nodes, sample_counts in zip(unpack_trees(fit_forest(data, settings)), samples):
        assert (sample_counts.mean(), (sample_counts > 0).mean()) == pytest.approx(
            (1, 0.632), abs=0.08
        )
        assert nodes["depth"].max() == 7
        weights = (
            np.eye(3)[block.labels] * data.class_weights() * sample_counts[:, None]
        )
        check_subtree(
            nodes, 0, block.bins[:, sample_counts > 0], weights[sample_counts > 0], 0
        )


def test_batched_file_backed_forest_matches_default_forest(data, rows, monkeypatch):
    settings = ForestSettings(n_trees=3, max_depth=4)
    expected = probabilities(fit_forest(data, settings), rows)
    monkeypatch.setattr(forest, "SHUFFLE_ROWS", 2 * N_ROWS)
    monkeypatch.setattr(ensemble, "BROADCAST_MODEL_BYTES", 1)
    model = fit_forest(data, settings)
    staged_df = stage(rows)
    assert probabilities(model, staged_df) == pytest.approx(expected)
    assert model.add_probabilities(staged_df).inputFiles() == staged_df.inputFiles()


def test_feature_bundles_compress_bins_losslessly():
    bin_counts = [256, 1, 2, 2, 3, 32, 7, 5, 2]
    bins = (
        np.random.default_rng(3)
        .integers(bin_counts, size=(500, len(bin_counts)))
        .T.astype(np.uint8)
    )
    bundles = binning.FeatureBundles([[0.0] * (size - 1) for size in bin_counts], 256)
    assert (
        len(bundles.pack(bins)) == 3
        and (bundles.unpack(bundles.pack(bins)) == bins).all()
    )


@pytest.mark.parametrize(
    ("fit", "settings"),
    [(fit_forest, ForestSettings(20)), (fit_boosted, BoostingSettings(20, 4))],
)
def test_trees_learn_feature_interaction(spark, data, fit, settings):
    model, (inputs, labels) = fit(data, settings), make_training_data(1)
    probs = probabilities(model, make_training_df(spark, inputs, labels))
    assert probs.sum(axis=1) == pytest.approx(1)
    assert (probs.argmax(axis=1) == labels).mean() > 0.88
    importances = model.importances()
    assert sum(importances) == pytest.approx(1)
    assert importances[3] == 0 and importances[4] < min(importances[:3])


@pytest.mark.parametrize("max_bins", [32, 128])
def test_continuous_feature_gets_equal_frequency_bins(spark, max_bins):
    values = np.random.default_rng(2).lognormal(size=(640, 1))
    [edges] = BinnedRows(make_training_df(spark, values, LABELS), 1, 42, max_bins).edges
    assert (
        np.bincount(np.searchsorted(edges, values[:, 0])).tolist()
        == [640 // max_bins] * max_bins
    )
