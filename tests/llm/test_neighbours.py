"""Test vantage-point trees against brute-force nearest-neighbour search."""

import math

import numpy as np
import pandas as pd
import pytest

from panelkit.llm.neighbours import VectorIndex
from panelkit.llm.queries import similar_vectors
from panelkit.llm.vantage_trees import (
    NearestNeighbours,
    build_tree,
    find_leaves_within_radius,
)
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(points, query_ids):
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest = [
            vec_id for vec_id in distances.argsort(kind="stable") if vec_id != query_id
        ][:10]
        yield from (
            (query_id, rank, n, distances[n]) for rank, n in enumerate(nearest, 1)
        )


def test_factor_one_is_exact_with_ties_duplicates_and_invalid_rows(table):
    points = np.random.default_rng(10).integers(1, 14, (1500, 3)).astype(float)
    points[::3] = points[0]
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, -math.inf, 1.0],
    ]
    input_rows = [
        *enumerate([*points.tolist(), *invalid]),
        (None, [1.0] * 3),
        (2000, [1.0, 2.0]),
    ]
    vectors = table(VECTOR_SCHEMA, *input_rows, input_rows[0], (50, [99.0] * 3))
    vectors = vectors.selectExpr("*", "'other' AS shard", "'other' AS score")
    queries = vectors.where("vec_id % 50 = 0 OR vec_id >= 1500")
    actual = VectorIndex(vectors, shard_values=24, sample_values=60).search(queries)
    assert rows(actual) == list(exact_neighbours(points, range(0, 1500, 50)))


def test_larger_factor_prunes_more_within_approximation_bound():
    points = np.random.default_rng(11).normal(size=(8000, 4))
    query_ids = np.arange(0, 8000, 50)
    kth_distances = np.array(
        [row[3] for row in exact_neighbours(points, query_ids)][9::10]
    )
    tree, n_distances = build_tree(points), {}
    for factor in (1, 3):
        knn, n_distances[factor] = (
            NearestNeighbours(query_ids, points[query_ids], np.full(160, np.inf), 10),
            0,
        )
        for leaf, query_indices in find_leaves_within_radius(
            tree, knn.queries, knn.reach, np.full(160, factor)
        ):
            knn.offer(query_indices, leaf, points[leaf])
            n_distances[factor] += len(leaf) * len(query_indices)
        assert (knn.distances[:, -1] <= factor * kth_distances).all()
    assert n_distances[3] < n_distances[1] < 0.3 * len(points) * len(query_ids)


def test_recall_on_sample_embeddings(spark, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    points = np.stack(embeddings.embedding).astype(float)
    expected = {
        (row[0], row[2]) for row in exact_neighbours(points, range(0, len(points), 100))
    }
    actual = {(row[0], row[2]) for row in rows(similar_vectors(spark, data_dir))}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def make_structured_vectors(kind, n_rows):
    """Generate 64-dimensional vectors in a low-rank subspace or with decaying component scales."""
    rng = np.random.default_rng(12)
    if kind == "fading":
        points = rng.normal(size=(n_rows, 64)) / np.arange(1, 65)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    else:
        points = rng.normal(size=(n_rows, kind)) @ rng.normal(size=(kind, 64))
    return points.astype(np.float32)


@pytest.mark.parametrize("kind", [4, 8, "fading"])
def test_selected_factor_maintains_recall_on_structured_vectors(spark, tmp_path, kind):
    points = make_structured_vectors(kind, 20_000)
    embeddings = pd.DataFrame({"vec_id": range(20_000), "embedding": list(points)})
    embeddings.to_parquet(tmp_path / "embeddings.parquet")
    expected = {
        (row[0], row[2])
        for row in exact_neighbours(points.astype(float), range(0, 20_000, 100))
    }
    actual = {(row[0], row[2]) for row in rows(similar_vectors(spark, str(tmp_path)))}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.93 * len(
        expected
    )


def test_exact_search_prunes_most_shards(table, monkeypatch):
    points = make_structured_vectors(4, 4000).astype(float)
    visit_counts = []
    original_visit = VectorIndex._visit

    def record_visit(index, routed_queries):
        visit_counts.append(routed_queries.count())
        return original_visit(index, routed_queries)

    monkeypatch.setattr(VectorIndex, "_visit", record_visit)
    vectors = table(VECTOR_SCHEMA, *enumerate(points.tolist()))
    index = VectorIndex(vectors, shard_values=64 * 64)
    actual = rows(index.search(vectors.where("vec_id % 50 = 0")))
    assert actual == list(exact_neighbours(points, range(0, 4000, 50)))
    assert visit_counts[0] == 80 and sum(visit_counts) < 80 * index.regions.count() / 3


def test_few_candidates_empty_tables_and_invalid_factor(table):
    pair_df = table(VECTOR_SCHEMA, (1, [3.0]), (2, [5.0]))
    empty_df = table(VECTOR_SCHEMA)
    index = VectorIndex(pair_df)
    assert rows(index.search(pair_df)) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    assert (
        rows(VectorIndex(empty_df).search(pair_df))
        == rows(index.search(empty_df))
        == []
    )
    assert index.choose_factor(empty_df) == 1
    with pytest.raises(ValueError, match="at least 1"):
        index.search(pair_df, factor=0.5)
