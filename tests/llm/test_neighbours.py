import math

import numpy as np
import pytest

from hoopstar.llm import neighbours, queries
from hoopstar.llm.multi_index import MultiIndex
from hoopstar.llm.neighbours import find_nearest_neighbours
from tests.support.compare import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    results: list, vectors: np.ndarray, k: int = 20
) -> float:
    """Assert that scores are exact and sorted, and return mean recall@k against brute force."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        query_rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        retrieved_ids = [row.vec_id for row in query_rows]
        assert query_id not in retrieved_ids and len(set(retrieved_ids)) == k
        assert [row.score for row in query_rows] == pytest.approx(
            scores[retrieved_ids], rel=1e-12
        )
        expected_ids = [
            n for n in np.argsort(-scores, kind="stable")[: k + 1] if n != query_id
        ][:k]
        recalls.append(len(set(retrieved_ids) & set(expected_ids)) / k)
    return np.mean(recalls)


def test_cells_are_traversed_by_summed_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    first_codebook, second_codebook = index.codebooks
    scores = [np.append(a, b) @ query for a in first_codebook for b in second_codebook]
    assert list(index.traverse(query)) == np.argsort(scores)[::-1].tolist()
    assert index.probe(query, [2] * 81, entries=5) == list(index.traverse(query))[:3]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_query_recall_is_at_least_90_percent(spark, data_root, size):
    embeddings_df = queries.read_table(
        spark, str(data_root / size), "embeddings"
    ).orderBy("vec_id")
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    results = queries.nearest_embeddings(spark, str(data_root / size)).collect()
    assert validate_and_compute_recall(results, vectors) >= 0.9


def test_recall_with_small_sample_varying_norms_and_heavily_duplicated_vector(table):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 12)) * rng.uniform(0.5, 2, size=(3_000, 1))
    vectors[::3] = vectors[0] * 10
    embeddings_df = table(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    results = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"),
        embeddings_df,
        centroids=16,
        sample_size=1_000,
        shard_rows=100,
    ).collect()
    assert validate_and_compute_recall(results, vectors) >= 0.9
    assert sorted(row.vec_id for row in results if row.query_id == 0) == list(
        range(3, 61, 3)
    )


def test_search_probes_small_fraction_of_index_for_clustered_vectors(
    table, monkeypatch
):
    rng = np.random.default_rng(2)
    depths = []
    original_best_entries = neighbours._best_entries
    vectors = np.tile(rng.normal(size=(100, 32)), (40, 1)) + rng.normal(
        0, 0.05, (4_000, 32)
    )
    embeddings_df = table(VECTOR_SCHEMA, *enumerate(vectors.tolist()))

    def record_depth(search, query_vectors, entries, depth):
        depths.append(depth)
        return original_best_entries(search, query_vectors, entries, depth)

    monkeypatch.setattr(neighbours, "_best_entries", record_depth)
    results = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df
    ).collect()
    assert (
        validate_and_compute_recall(results, vectors) >= 0.9
        and depths[-1] < len(vectors) / 20
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-3.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
    ]
    embeddings_df = table(
        VECTOR_SCHEMA, *rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)
    )
    embeddings_df = embeddings_df.selectExpr("*", "'x' AS cell", "'y' AS score")
    assert_rows(
        find_nearest_neighbours(
            embeddings_df.filter("vec_id NOT IN (1, 2) OR vec_id IS NULL"),
            embeddings_df,
        ),
        [(0, 1, 2, 1.0), (0, 2, 2, 1.0), (0, 3, 1, -3.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(table, rows):
    result_df = find_nearest_neighbours(
        table(VECTOR_SCHEMA, *rows), table(VECTOR_SCHEMA, *rows)
    )
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
