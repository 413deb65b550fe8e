"""Tests for cell traversal order and nearest-neighbour search against brute force."""

from math import inf, nan

import numpy as np
import pytest

from offblock.llm import multi_index, queries
from offblock.llm.codebooks import Codebooks
from offblock.llm.multi_index import build_index, depth_for_recall, search
from tests.llm import support

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - vectors[query_id], axis=1)
        nearest = sorted(pair for pair in zip(distances, ids) if pair[1] != query_id)[
            :k
        ]
        rows += [
            (query_id, rank, n, pytest.approx(d))
            for rank, (d, n) in enumerate(nearest, 1)
        ]
    return rows


def recall(actual: list, expected: list) -> float:
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def test_traverses_each_cell_once_in_distance_order():
    points = np.random.default_rng(0).normal(size=(200, 5))
    codebooks = Codebooks(points, 7, seed=0)
    cells = list(codebooks.traverse(points[0]))
    distances = np.add.outer(*codebooks.half_distances(points[0])).ravel()
    assert sorted(cells) == list(range(49)) and (np.diff(distances[cells]) >= 0).all()
    assert cells[0] == codebooks.cells(points[:1])[0]


def test_searches_clustered_vectors_with_skewed_cell(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "MIN_SHARD_ENTRIES", 1)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 8)).repeat(75, axis=0) + rng.normal(0, 0.2, (3000, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    index = build_index(df, max_sample=1000)
    query_df = df.where("vec_id % 50 = 0")
    expected = brute_force_knn(vectors, range(0, 3000, 50), 10)

    assert index.size == 3000
    assert np.diff(index.layout.bounds).max() > 2 * index.layout.shard_entries
    assert sorted(search(index, query_df, 10, index.size).collect()) == expected
    depth = depth_for_recall(index, 10)
    assert (
        depth < 300
        and recall(search(index, query_df, 10, depth).collect(), expected) >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {0: [1.0, 0.0], -7: [1.0, 1.0], 3: [1.0, -1.0], 4: [1.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid.items(),
        (4, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid, 10),
    ]
    df = support.with_colliding_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    actual = search(build_index(df), df, 10).collect()
    assert sorted(actual) == brute_force_knn(valid, sorted(valid), 10)


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert search(build_index(df), df, 10).collect() == []


def test_query_meets_recall_target_with_exact_scores(spark, large_dataset):
    vectors = {
        x["vec_id"]: x["embedding"]
        for x in support.table_rows(large_dataset, "embeddings")
    }
    expected = brute_force_knn(vectors, [n for n in vectors if n % 100 == 0], 10)
    actual = queries.nearest_neighbours(spark, large_dataset).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for row in actual:
        distance = np.linalg.norm(
            np.subtract(vectors[row.query_id], vectors[row.vec_id])
        )
        assert row.score == pytest.approx(distance, abs=1e-12)
