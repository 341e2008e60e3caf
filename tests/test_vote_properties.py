"""Vote rules against a plain Python arg-max on many random rows (nulls, negative weights and ties included)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowlearn.functions.votes import class_totals_from_columns, positive_argmax, signed_argmax


def _brute(preds, weights, positive: bool) -> int:
    totals = {}
    for p, w in zip(preds, weights):
        if p is None or w is None:
            continue
        totals[p] = round(totals.get(p, 0.0) + w, 9)
    totals = {c: round(t, 6) for c, t in totals.items()}
    if positive:
        totals = {c: t for c, t in totals.items() if t > 0}
    if not totals:
        return 0
    best = max(totals.values())
    return min(c for c, t in totals.items() if t == best)


def test_column_votes_match_brute_force(spark):
    rng = np.random.default_rng(11)
    weights = [1.0, 0.5, 0.5, -0.25, 2.0, 0.75]
    rows = []
    for i in range(400):
        preds = [None if rng.random() < 0.1 else int(rng.integers(0, 6)) for _ in weights]
        rows.append((i, *preds))
    cols = [f"p{j}" for j in range(len(weights))]
    df = spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} int" for c in cols))
    totals = class_totals_from_columns(cols, weights)
    got = (df.select("id", *cols, *[t.alias(f"t{c}") for c, t in enumerate(totals)])
           .select("id", *cols,
                   positive_argmax([F.col(f"t{c}") for c in range(6)]).alias("pos"),
                   signed_argmax([F.col(f"t{c}") for c in range(6)]).alias("sig"))
           .collect())
    for r in got:
        preds = [r[c] for c in cols]
        assert r["pos"] == _brute(preds, weights, True)
        assert r["sig"] == _brute(preds, weights, False)


def test_three_way_split(spark):
    from flowlearn.operators.sampling import random_split
    ids = spark.range(30000).select(F.col("id").alias("row_id"))
    sizes = {r["part"]: r["n"] for r in random_split(ids, (0.5, 0.3, 0.2), seed=4)
             .groupBy("part").agg(F.count("*").alias("n")).collect()}
    n = 30000
    for part, f in enumerate((0.5, 0.3, 0.2)):
        assert abs(sizes[part] - f * n) <= 5 * np.sqrt(n * f * (1 - f))
