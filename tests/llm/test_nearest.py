"""Tests for the projected kd-tree search against brute-force cosine similarity."""

from collections import defaultdict

import numpy as np
import pytest

from kerbwatch.llm import nearest, queries
from kerbwatch.llm.kd_search import KdTree, chi_square_quantile, squared_search_radius
from kerbwatch.llm.nearest import IndexSettings, find_nearest_neighbours
from kerbwatch.session import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import data_folder, read_rows, collect_rows

HIGH_CONFIDENCE_SETTINGS = IndexSettings(confidence=1 - 1e-9)


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, float]]:
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    cosines = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
    top_ids = [
        vec_id
        for vec_id in np.argsort(-cosines, kind="stable").tolist()
        if vec_id != query_id
    ][:k]
    return [(vec_id, pytest.approx(cosines[vec_id], abs=1e-14)) for vec_id in top_ids]


def collect_neighbours_by_query(df) -> dict[int, list[tuple[int, float]]]:
    neighbours = defaultdict(list)
    for row in collect_rows(df.orderBy("query_id", "rank")):
        neighbours[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(neighbours[row["query_id"]])
    return neighbours


@pytest.mark.parametrize(
    ("probability", "degrees", "quantile"), [(0.95, 1, 3.842), (0.99, 10, 23.21)]
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, quantile):
    assert chi_square_quantile(probability, degrees) == quantile


def test_leaf_distances_are_lower_bounds_and_close_neighbour_prunes_most_leaves():
    points = np.random.default_rng(1).normal(size=(4000, 6))
    tree = KdTree(points, 64)
    lower_bounds = tree.gaps(points[:50])
    distances = ((points[:50, None] - points) ** 2).sum(axis=2)
    assert (lower_bounds[:, tree.leaf_of(points)] <= distances + 1e-12).all()
    assert (
        lower_bounds
        <= squared_search_radius(np.array(0.999), chi_square_quantile(0.99, 6))
    ).mean() < 0.1


def test_high_confidence_search_is_exact_with_many_cells_and_skewed_data(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "CELL_COMPONENTS", (1600, 1600))
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 8))[rng.integers(30, size=1500)] + rng.normal(
        0, 0.1, (1500, 8)
    )
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = collect_neighbours_by_query(
        find_nearest_neighbours(
            df, df.where("vec_id % 20 = 0"), 5, HIGH_CONFIDENCE_SETTINGS
        )
    )
    assert actual == {
        query_id: brute_force_top_k(vectors, query_id, 5)
        for query_id in range(0, 1500, 20)
    }


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [(10, [1.0, 0.0]), (11, [1e200]), (12, [-3e-200, 4e-200])]
    df = embeddings(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, valid_rows[0], (None, [1.0, 1.0])],
    )
    low_score = pytest.approx(-0.6)
    assert collect_neighbours_by_query(find_nearest_neighbours(df, df, 5)) == {
        10: [(11, 1.0), (12, low_score)],
        11: [(10, 1.0), (12, low_score)],
        12: [(10, low_score), (11, low_score)],
    }
    assert find_nearest_neighbours(embeddings(spark, []), df, 5).isEmpty()


def test_query_has_high_recall_with_exact_scores(spark):
    folder = data_folder("sf0.1")
    rows = sorted(read_rows(folder, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    actual = collect_neighbours_by_query(queries.nearest_embeddings(spark, folder))
    assert {
        query_id: len(neighbours) for query_id, neighbours in actual.items()
    } == dict.fromkeys(range(0, len(rows), 50), 5)
    assert (
        np.mean(
            [
                expected in neighbours
                for query_id, neighbours in actual.items()
                for expected in brute_force_top_k(vectors, query_id, 5)
            ]
        )
        >= 0.95
    )
