"""Laws of the samplers: exact sizes, reproducibility, independence of partitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlearn.operators import sampling


@pytest.fixture(scope="module")
def weighted(spark):
    # ids 0..999 with weight id/10: id 0 has weight 0 and can never be drawn
    return spark.range(1000).select(F.col("id").alias("row_id"), (F.col("id") / 10.0).alias("w"))


def test_weighted_split_exact_k(weighted):
    out = sampling.weighted_split(weighted, 500, seed=3)
    rows = out.collect()
    chosen = [r["row_id"] for r in rows if r["selected"]]
    rest = [r["row_id"] for r in rows if not r["selected"]]
    assert len(chosen) == 500 and len(rest) == 500 and 0 not in chosen
    assert np.mean(chosen) > np.mean(rest)


def test_weighted_split_is_partition_independent(weighted):
    a = {r["row_id"] for r in sampling.weighted_split(weighted, 300, seed=9).where("selected").collect()}
    b = {r["row_id"] for r in sampling.weighted_split(weighted.repartition(7), 300, seed=9).where("selected").collect()}
    c = {r["row_id"] for r in sampling.weighted_split(weighted, 300, seed=10).where("selected").collect()}
    assert a == b and a != c


def test_weighted_split_too_many(weighted):
    with pytest.raises(ValueError):
        sampling.weighted_split(weighted, 1000, seed=1)


def test_weighted_split_narrowing_search(weighted, monkeypatch):
    """The bucketed search for the k-th key gives the same cut as ordering directly."""
    direct = {r["row_id"] for r in sampling.weighted_split(weighted, 777, seed=5).where("selected").collect()}
    monkeypatch.setattr(sampling, "DIRECT_ORDER_ROWS", 50)
    monkeypatch.setattr(sampling, "SEARCH_BUCKETS", 8)
    narrowed = {r["row_id"] for r in sampling.weighted_split(weighted, 777, seed=5).where("selected").collect()}
    assert direct == narrowed


def test_weighted_split_matches_successive_draws(spark):
    """Inclusion frequencies over many seeds match brute-force successive weighted draws."""
    w = [1.0, 2.0, 3.0, 4.0, 10.0]
    k, seeds = 2, 200
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(w)], "row_id long, w double")
    keyed = (rows.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))))
             .withColumn("_key", -F.log(F.lit(1.0)) / F.col("w")))
    # the library's key for each seed, computed for all seeds in one job
    from flowlearn.functions.hashing import uniform
    keyed = keyed.withColumn("_key", -F.log(uniform(F.concat(F.lit("weighted_split/"), F.col("seed")),
                                                    F.col("row_id"))) / F.col("w"))
    from pyspark.sql import Window
    ranked = keyed.withColumn("r", F.row_number().over(Window.partitionBy("seed").orderBy("_key", "row_id")))
    freq = {r["row_id"]: r["n"] / seeds for r in
            ranked.where(F.col("r") <= k).groupBy("row_id").agg(F.count("*").alias("n")).collect()}
    # exact inclusion probability of successive draws, by enumeration
    p = np.array(w) / sum(w)
    incl = np.zeros(len(w))
    for i in range(len(w)):
        for j in range(len(w)):
            if i != j:
                pij = p[i] * p[j] / (1 - p[i])
                incl[i] += pij
                incl[j] += pij
    for i in range(len(w)):
        se = math.sqrt(incl[i] * (1 - incl[i]) / seeds)
        assert abs(freq.get(i, 0.0) - incl[i]) <= 5 * se + 1e-9
    # and one seed of the library itself draws exactly the same pair
    lib = {r["row_id"] for r in sampling.weighted_split(rows, k, seed=4).where("selected").collect()}
    brute = {r["row_id"] for r in ranked.where((F.col("seed") == 4) & (F.col("r") <= k)).collect()}
    assert lib == brute


def test_random_split_laws(spark):
    ids = spark.range(20000).select(F.col("id").alias("row_id"))
    a = sampling.random_split(ids, (0.7, 0.3), seed=0)
    b = sampling.random_split(ids.repartition(5), (0.7, 0.3), seed=0)
    sizes = {r["part"]: r["n"] for r in a.groupBy("part").agg(F.count("*").alias("n")).collect()}
    n = 20000
    assert abs(sizes[0] - 0.7 * n) <= 5 * math.sqrt(n * 0.7 * 0.3)
    assert a.exceptAll(b).count() == 0
    c = sampling.random_split(ids, (0.7, 0.3), seed=1)
    assert a.exceptAll(c).count() > 0


def test_weighted_distinct_sample_laws(spark):
    values = spark.createDataFrame([(i, 1000 if i == 0 else 10) for i in range(50)], "device_id long, weight long")
    out = sampling.weighted_distinct_sample(values, k=10, seed=2).collect()
    assert sorted(r["draw"] for r in out) == list(range(1, 11))
    assert len({r["device_id"] for r in out}) == 10
    again = sampling.weighted_distinct_sample(values, k=10, seed=2).collect()
    assert sorted((r["device_id"], r["draw"]) for r in out) == sorted((r["device_id"], r["draw"]) for r in again)
    assert len(sampling.weighted_distinct_sample(values, k=80, seed=2).collect()) == 50


def test_cumulative_and_replicate(spark):
    rows = spark.createDataFrame([(1, 0), (2, 3), (3, 9)], "row_id long, batch_id int")
    steps = sampling.cumulative_batches(rows).groupBy("row_id").agg(F.min("step"), F.count("*")).collect()
    assert sorted((r[0], r[1], r[2]) for r in steps) == [(1, 0, 10), (2, 3, 7), (3, 9, 1)]
    rep = sampling.replicate_rows(rows, 2)
    assert rep.count() == 9 and rep.where("copy = 0").drop("copy").exceptAll(rows).count() == 0
