"""Nearest vectors against comparing all of them."""

from __future__ import annotations

import math

import numpy as np

import flowlearn.llm.nearest as module
from flowlearn.llm.nearest import nearest, probes

SCHEMA = "vec_id long, embedding array<float>"


def _brute_force(vectors: np.ndarray, every: int, k: int) -> dict[int, list[int]]:
    ids, out = np.arange(len(vectors)), {}
    for q in range(0, len(vectors), every):
        score = np.round(vectors @ vectors[q], 12)
        order = [i for i in np.lexsort((ids, -score)) if i != q]
        out[q] = order[:k]
    return out


def _found(spark, rows: list, every: int, k: int) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for r in sorted(nearest(spark.createDataFrame(rows, SCHEMA), every, k).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found = out.setdefault(r["query_id"], [])
        found.append(r["vec_id"])
        assert r["rank"] == len(found)
    return out


def test_small_tables_are_searched_whole(spark):
    vectors = np.random.default_rng(0).standard_normal((300, 12)).astype("f4")
    vectors[100:130] = vectors[5]
    found = _found(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], 10, 7)
    assert found == _brute_force(vectors.astype(float), 10, 7)


def test_most_neighbours_are_found_through_buckets(spark, monkeypatch):
    monkeypatch.setattr(module, "BUCKET_ROWS", 150)
    monkeypatch.setattr(module, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    vectors = (centres[rng.integers(0, 40, 3000)] + 0.2 * rng.standard_normal((3000, 16))).astype("f4")
    found = _found(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], 50, 20)
    want = _brute_force(vectors.astype(float), 50, 20)
    assert set(found) == set(want)
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.95 * sum(map(len, want.values()))


def test_small_numbers_rank_like_large_ones(spark):
    vectors = np.random.default_rng(2).standard_normal((200, 8)) * 1e-7
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype("f4"))]
    assert _found(spark, rows, 20, 5) == _brute_force(vectors.astype("f4").astype(float) * 1e7, 20, 5)


def test_queries_with_too_few_in_their_buckets_are_filled_up(spark, monkeypatch):
    monkeypatch.setattr(module, "BUCKET_ROWS", 20)
    monkeypatch.setattr(module, "BLOCK_ROWS", 100)
    vectors = np.random.default_rng(3).standard_normal((400, 8)).astype("f4")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    ranks = nearest(table, 20, 30, chance=0.05).groupBy("query_id").count().collect()
    assert [r["count"] for r in ranks] == [30] * 20


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [None, 1.0]),
            (7, [0.5, 1.0]), (8, [0.5, -1.0]), (None, [1.0, 1.0]), (7, [0.5, 1.0])]
    assert _found(spark, rows, 2, 5) == {0: [7, 8], 8: [0, 7]}
    assert _found(spark, rows[1:7], 2, 5) == {}
    assert nearest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_are_visited_by_chance():
    visited = probes(np.array([0.9, 3.5]), 0.3, 0.9)
    assert visited[0] == (0, 3) and visited[1] == (1, 3)
    assert len(set(visited)) == len(visited)
