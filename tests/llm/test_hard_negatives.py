"""Hard negatives against ranking every row for every pair."""

from __future__ import annotations

import math

import numpy as np

import flowlearn.llm.hard_negatives as module
from flowlearn.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def _brute_force(rows: list[tuple], every: int, positives: int, k: int, low: int = 30, high: int = 90) -> set[tuple]:
    usable = [(i, [math.floor(256.0 * x) for x in v], y) for i, v, y in rows
              if v and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, x, label in usable:
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(x, v)), i, y) for i, v, y in usable if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [r for r in ranked if r[2] != label and low * -p <= 100 * -r[0] <= high * -p]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(window[:k], 1)}
    return out


def _found(spark, rows: list, **options) -> set[tuple]:
    found = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def _rows(n: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    vectors = (rng.standard_normal((n, 8)) * 0.3).astype("f4")
    vectors[n // 2: n // 2 + n // 4] = vectors[3]  # a vector that a quarter of the rows share
    return [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]


def test_windows_equal_brute_force(spark):
    rows = _rows(400, 0)
    want = _brute_force(rows, 10, 5, 10)
    assert want and _found(spark, rows, every=10) == want


def test_blocks_of_anchors_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 2)
    rows = _rows(200, 1)
    assert _found(spark, rows, every=10, positives=3, k=4) == _brute_force(rows, 10, 3, 4)


def test_unusable_rows_take_no_part(spark):
    rows = _rows(60, 2)
    odd = [(100, None, 1), (110, [], 1), (120, [None] * 8, 1), (130, [math.nan] * 8, 1), (140, [math.inf] + [0.0] * 7, 1),
           (150, rows[0][1], None), (160, [0.0] * 8, 1)]
    assert _found(spark, rows + odd, every=10) == _brute_force(rows + odd, 10, 5, 10)
    assert _found(spark, [*rows, *rows, (None, rows[0][1], 1)], every=10) == _brute_force(rows, 10, 5, 10)
    assert _found(spark, [], every=10) == set()
    assert _found(spark, odd[:3], every=10) == set()


def test_large_whole_numbers_stay_exact(spark):
    rows = [(i, [float(2 ** 19 + i), 1.0], i % 2) for i in range(40)]
    assert _found(spark, rows, every=10, low=0, high=100) == _brute_force(rows, 10, 5, 10, 0, 100)
