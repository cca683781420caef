"""Tests for exact top-k search against brute-force scoring."""

import math

import numpy as np

from cohortline.llm import impact_search
from cohortline.llm.impact_search import (
    Shard,
    build_index,
    build_shard_arrays,
    quantize,
    search,
)
from tests.llm.samples import assert_rows

EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in (row for row in vectors if row[0] % 10 == 0):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def top(spark, rows, k):
    vectors = quantize(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).selectExpr(
            "*", "1 AS x", "1 AS vector", "1 AS shard"
        )
    )
    return search(
        build_index(vectors), vectors.filter("vec_id % 10 = 0"), k, exclude_own_id=True
    )


def test_ranking_is_exact_with_multiple_shards_and_edge_case_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(impact_search, "COMPONENTS_PER_SHARD", 2500)
    vectors = np.random.default_rng(0).normal(0, 0.3, (600, 16)).tolist()
    vectors[::3] = [vectors[0]] * 200
    rows = [
        *enumerate(vectors),
        (1000, [0.0] * 16),
        (1010, []),
        (1020, [3.0]),
        (-10, [-9e5] * 17),
        (10, vectors[10]),
    ]
    invalid_rows = [
        (2000, None),
        (2010, [1.0, None]),
        (2020, [math.nan]),
        (2030, [-math.inf]),
    ]
    invalid_rows += [(2040, [1e30]), (None, [9.0])]
    assert_rows(top(spark, rows + invalid_rows, 5), brute_force_top_k(rows, 5))


def test_returns_all_candidates_when_fewer_than_k_even_with_negative_scores(spark):
    assert_rows(
        top(spark, [(0, [1.0]), (1, [-1.0]), (2, [-0.001])], 5),
        [(0, 1, 2, -256), (0, 2, 1, -65536)],
    )
    assert top(spark, [], 5).collect() == []


def test_search_terminates_early_on_skewed_impacts():
    rng = np.random.default_rng(1)
    vectors = np.minimum(rng.pareto(1.5, (5000, 32)) * 3, 250).astype(np.int64)
    shard = Shard.of(build_shard_arrays(np.arange(5000), vectors))
    query = np.array([500, 400, 300] + [1] * 29)
    candidates, n_postings_read = shard.possible_members(query, 5, np.ones(5000, bool))
    assert set(np.argsort(-vectors @ query)[:5]) <= set(candidates)
    assert len(candidates) < 100 and n_postings_read < np.count_nonzero(vectors) / 4
