import math

import numpy as np
import pytest

from starload.llm import jobs
from starload.llm.forest import Forest
from starload.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, stored

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float64)
    result = []
    for query in np.flatnonzero(ids % 100 == 0):
        distances = np.linalg.norm(vectors - vectors[query], axis=1)
        nearest = [
            row for row in np.lexsort((ids, distances))[: k + 1] if row != query
        ][:k]
        result += [
            (ids[query], rank, ids[row], distances.item(row))
            for rank, row in enumerate(nearest, start=1)
        ]
    return result


def search(spark, rows, **options):
    vectors = make_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS score"
    )
    return find_nearest_neighbours(
        vectors, vectors.where("vec_id % 100 = 0"), SearchConfig(**options)
    )


def assert_recall(actual, rows):
    exact = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(rows)
    }
    hits = [row for row in actual if (row.query_id, row.vec_id) in exact]
    assert len(actual) == len(exact) and len(hits) >= 0.9 * len(exact)
    assert [row.score for row in hits] == pytest.approx(
        [exact[row.query_id, row.vec_id] for row in hits], abs=1e-12
    )


def test_recall_on_sample(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in stored(sample_dir, "embeddings")
    ]
    assert_recall(jobs.search_embeddings(spark, sample_dir).collect(), rows)


def test_recall_with_forest_fitted_on_subsample(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(8000, 16)).tolist()))
    assert_recall(
        search(
            spark, rows, sample_size=2000, min_candidates=0, block_rows=500
        ).collect(),
        rows,
    )


def test_search_visits_query_leaves_first_and_finds_neighbours_early():
    sample = np.random.default_rng(1).normal(size=(4096, 8))
    forest = Forest.fit(sample, trees=4, leaf_size=16, seed=0)
    visit_order = list(forest.search(sample[0]))
    assert visit_order[:4] == forest.leaves_of(sample[:1])[0].tolist() and sorted(
        visit_order
    ) == list(range(forest.leaves))
    nearest = [
        np.argsort(np.linalg.norm(sample - query, axis=1))[1:11]
        for query in sample[:100]
    ]
    visit_ranks = [
        forest.turns(query)[forest.leaves_of(sample[rows])].min(axis=1)
        for query, rows in zip(sample, nearest)
    ]
    assert np.quantile(visit_ranks, 0.95) < forest.leaves / 25


def test_splits_duplicate_vectors_into_blocks_and_breaks_ties_by_lowest_id(spark):
    vectors = (
        np.random.default_rng(2).integers(1, 5, size=(900, 3)).astype(float).tolist()
    )
    rows = [
        (i, [1e6, 1e6, 1e6 + i % 7 * 1e-3] if i % 3 == 0 else vector)
        for i, vector in enumerate(vectors)
    ]
    assert_same_rows(search(spark, rows, block_rows=20), brute_force_neighbours(rows))


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [4.0, 4.0]), (3, [0.0, -2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        (None, [1.0, 1.0]),
        *[(100 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)],
    ]
    assert_same_rows(search(spark, rows), brute_force_neighbours(valid_rows))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows).collect() == []
