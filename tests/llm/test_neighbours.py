"""Tests for vantage-point tree k-NN search against brute-force scoring."""

import math

import numpy as np
import pytest

from gaitkeeper.llm import neighbours, queries
from gaitkeeper.llm.vantage_tree import KnnSearch, VantagePointTree
from tests.llm.corpora import with_clashing_columns
from tests.support import row_multiset

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, query_rows, k):
    for query_id, query in query_rows:
        candidates = [
            (n, vector)
            for n, vector in rows
            if n != query_id and len(vector) == len(query)
        ]
        scored = sorted(
            (-np.multiply(query, vector).cumsum()[-1], n) for n, vector in candidates
        )
        for rank, (neg_score, n) in enumerate(scored[:k], 1):
            yield query_id, rank, n, -neg_score


@pytest.mark.parametrize("whole_numbers", [False, True])
def test_search_is_exact_without_relaxation(spark, whole_numbers):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 4)) * rng.uniform(0.2, 3, (900, 1))
    points = np.ceil(points) if whole_numbers else points
    points[::3] = points[1]
    rows = [(n, point.tolist()) for n, point in enumerate(points) if point.any()]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    options = {"shard_rows": 300, "block_queries": 40, "leaf_size": 8}
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 7, relaxation=1, **options
    )
    assert row_multiset(result_df) == row_multiset(
        brute_force_neighbours(rows, [row for row in rows if row[0] % 10 == 0], 7)
    )


def test_pruning_and_relaxation_reduce_comparisons():
    points = np.random.default_rng(0).normal(size=(5_000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids = np.arange(len(points))
    tree = VantagePointTree(ids, points, leaf_size=16)
    exact, relaxed = (
        KnnSearch(tree, ids[:100], points[:100], 5, factor) for factor in (1, 3)
    )
    assert 2 * relaxed.compared < exact.compared < 0.2 * 100 * len(points)


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        *[(3, [1e-200, 0.0])] * 2,
        (4, [1.0]),
        (5, [2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = neighbours.nearest_neighbours(vectors_df, vectors_df, 20)
    assert row_multiset(result_df) == row_multiset(
        brute_force_neighbours(valid_rows, dict(valid_rows).items(), 20)
    )


def test_no_candidates_or_no_queries_returns_no_rows(spark):
    single_df, empty_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([(1, [1.0])], [])
    )
    for vectors_df, queries_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert neighbours.nearest_neighbours(vectors_df, queries_df, 3).collect() == []


def test_query_reaches_90_percent_recall_with_exact_scores(spark, sample_dir):
    rows = [
        row[:2] for row in queries.read_table(spark, sample_dir, "embeddings").collect()
    ]
    ranked = list(
        brute_force_neighbours(
            rows, [row for row in rows if row[0] % 20 == 0], len(rows)
        )
    )
    ground_truth = [(query_id, n) for query_id, rank, n, _ in ranked if rank <= 20]
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert set(row_multiset(result_df.drop("rank"))) <= {
        (query_id, n, score) for query_id, _, n, score in ranked
    }
    recall = len(
        set(row_multiset(result_df.select("query_id", "vec_id"))) & set(ground_truth)
    ) / len(ground_truth)
    assert recall >= 0.9
    assert (
        neighbours.recall(
            result_df, spark.createDataFrame(ground_truth, ["query_id", "vec_id"])
        )
        == recall
    )
