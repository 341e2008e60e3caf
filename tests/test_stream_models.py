"""Stream models against brute-force replays of the same records in numpy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from flowlearn.jobs import streams
from flowlearn.sources.tables import read_table
from flowlearn.streaming import consumers
from flowlearn.streaming import records as R


def _train_windows(spark, data_dir):
    recs = R.decode(read_table(spark, data_dir, "stream_records").dropDuplicates(R.RECORD_KEY))
    rows = (recs.where(F.col("valid") & (F.col("topic") == R.TRAIN_TOPIC))
            .select(R.window_start(F.col("ts")).alias("window_start"), R.features(F.col("x")).alias("x"),
                    R.binary_target(F.col("label")).alias("y"))
            .orderBy("window_start", "x").toPandas())
    return rows


def test_stream_sgd_matches_a_numpy_replay(spark, sf_small):
    got = streams.stream_logistic_sgd(spark, sf_small).orderBy("window_start").toPandas()
    rows = _train_windows(spark, sf_small)
    w = np.zeros(115)
    want = []
    for ws, g in rows.groupby("window_start", sort=True):
        x = np.nan_to_num(np.stack(g.x.values).astype(float))
        y = g.y.values.astype(float)
        pre = float(np.mean(((x @ w) > 0).astype(float) == y))
        for t in range(1, 51):
            p = 1.0 / (1.0 + np.exp(-(x @ w)))
            w = w - (0.1 / math.sqrt(t)) * ((p - y) @ x) / len(y)
        want.append((ws, len(y), pre, w.copy()))
    assert len(got) == len(want)
    for r, (ws, n, pre, coef) in zip(got.itertuples(), want):
        assert r.n == n and r.prequential_accuracy == pre
        assert np.allclose(np.array(r.coefficients), coef, rtol=1e-9, atol=1e-12)


def test_small_and_large_sgd_windows_agree_with_a_missing_statistic(spark, tmp_path, monkeypatch):
    """Made-up records: two windows, one of them with a NaN statistic, stepped as small and as large ones."""
    rng = np.random.default_rng(3)
    x = np.abs(rng.normal(size=(60, 115)))
    names = rng.choice(["benign_traffic", "syn"], 60)
    lines = [",".join(["7", "NaN" if i == 5 else str(row[1]), *map(str, row[2:]), name])
             for i, (row, name) in enumerate(zip(x, names))]
    rows = [(R.TRAIN_TOPIC, 0, i, str(i), line, 1_000_000 * (i % 2) * 10) for i, line in enumerate(lines)]
    fresh = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, us long")
    fresh = fresh.withColumn("ts", F.timestamp_micros("us")).drop("us")
    results = []
    for most in (1000, 0):
        monkeypatch.setattr(consumers, "TASK_ROWS", most)
        out = str(tmp_path / str(most))
        consumers.sgd_handler(out, steps=4)(fresh, 0)
        results.append(spark.read.parquet(f"{out}/coefficients").orderBy("window_start").toPandas())
    assert R.decode(fresh).where("valid and exists(x, v -> isnan(v))").count() == 1
    valid = R.decode(fresh).where("valid").select("offset", R.features(F.col("x")).alias("x"),
                                                  R.binary_target(F.col("label")).alias("y")).toPandas()
    w = np.zeros(115)
    for k in (0, 1):
        part = valid[valid.offset % 2 == k]
        z, y = np.nan_to_num(np.stack(part.x.values).astype(float)), part.y.values.astype(float)
        right = float(np.mean((z @ w > 0) == y))
        for t in range(1, 5):
            w = w - 0.1 / math.sqrt(t) * ((1 / (1 + np.exp(-(z @ w))) - y) @ z) / len(y)
        for got in results:
            assert len(got) == 2 and got.n[k] == len(y) and got.prequential_accuracy[k] == right
            assert np.allclose(got.coefficients[k], w, rtol=1e-9, atol=1e-12)


def test_stream_predict_matches_dot_products(spark, sf_small):
    rng = np.random.default_rng(7)
    w = list(rng.normal(size=115) * 0.01)
    got = streams.stream_predict(spark, sf_small, coefficients=w).toPandas()
    recs = R.decode(read_table(spark, sf_small, "stream_records").dropDuplicates(R.RECORD_KEY))
    test = (recs.where(F.col("valid") & (F.col("topic") == R.TEST_TOPIC))
            .select(*R.RECORD_KEY, R.features(F.col("x")).alias("x"), "label").toPandas())
    assert len(got) == len(test)
    merged = got.merge(test, on=R.RECORD_KEY)
    margins = np.array([float(np.dot(np.array(x, dtype=float), w)) for x in merged.x])
    assert np.allclose(merged.margin.values, margins, rtol=1e-9, atol=1e-9)
    assert ((merged.margin > 0).astype(int) == merged.prediction).all()
    assert ((merged.label != 1).astype(int) == merged.target).all()


def test_stream_ensemble_laws(spark, sf_tiny):
    got = streams.stream_incremental_ensemble(spark, sf_tiny).orderBy("window_start").toPandas()
    recs = R.decode(read_table(spark, sf_tiny, "stream_records").dropDuplicates(R.RECORD_KEY)).where("valid")
    n_test = recs.where(F.col("topic") == R.TEST_TOPIC).count()
    assert got.n_test.sum() == n_test
    assert got.n_members.is_monotonic_increasing
    assert got.ensemble_accuracy.between(0, 1).all()
    n_train_windows = (recs.where(F.col("topic") == R.TRAIN_TOPIC)
                       .select(R.window_start(F.col("ts"))).distinct().count())
    assert got.n_members.max() <= n_train_windows


def test_windows_are_stepped_in_stretches():
    sizes = [(30, 5), (10, 2), (20, 3), (40, 20), (50, 1)]
    assert consumers.stretches(sizes, 10) == [[(10, 2), (20, 3), (30, 5)], [(40, 20)], [(50, 1)]]
    assert consumers.stretches([], 10) == []


def test_a_margin_that_is_no_number_predicts_benign(spark, tmp_path):
    """A made-up record with a NaN statistic."""
    line = ",".join(["7", "NaN", *["1"] * 113, "syn"])
    fresh = spark.createDataFrame([(R.TEST_TOPIC, 0, 0, "1", line)], "topic string, partition int, offset long, key string, value string")
    consumers.predict_handler(str(tmp_path), [1.0] * 115)(fresh.withColumn("ts", F.timestamp_micros(F.lit(0))), 0)
    found = spark.read.parquet(f"{tmp_path}/predictions").first()
    assert math.isnan(found["margin"]) and found["prediction"] == 0


def test_only_test_records_are_decoded_for_scoring(spark, sf_tiny, monkeypatch):
    topics, decode = set(), consumers._decoded
    def noted(rows):
        topics.update(r["topic"] for r in rows.select("topic").distinct().collect())
        return decode(rows)
    monkeypatch.setattr(consumers, "_decoded", noted)
    assert streams.stream_predict(spark, sf_tiny).count() > 0
    assert topics == {R.TEST_TOPIC}
