"""Forests of small windows: what they learn, and that closed votes change no result."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlearn.jobs import streams
from flowlearn.operators import small_forests
from flowlearn.streaming import consumers


def _forest(x, y, seed):
    return {name: np.array(column) for name, column in small_forests.grow(x, y, 3, seed).items()}


def test_a_forest_learns_its_rows():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 20))
    x[:, ::2] = x[:, :1]
    y = (x[:, 0] > 0).astype(int) + (x[:, 0] > 1)
    assert (small_forests.predict(_forest(x, y, 5), x, 3) == y).mean() > 0.95
    assert (small_forests.predict(_forest(x[:1], y[:1], 5), x, 3) == y[0]).all()


def test_closed_rows_keep_the_vote_of_all_members():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 5))
    members = []
    for i in reversed(range(600)):
        rows = rng.integers(300, size=3)
        members.append((i // 2, 1.04 ** i * (i % 3), _forest(x[rows], rng.integers(3, size=3), i)))
    want = np.zeros((300, 3))
    for first, weight, forest in members:
        want[np.arange(first, 300), small_forests.predict(forest, x[first:], 3)] += weight
    got, is_open = np.zeros((300, 3)), np.ones(300, dtype=bool)
    small_forests.add_votes(got, x, is_open, members, 0.0)
    assert not is_open.all() and (got.argmax(axis=1) == want.argmax(axis=1)).all()


@pytest.mark.parametrize("most", [0, 10_000])
def test_small_and_large_windows_give_one_member_each(spark, tmp_path, monkeypatch, most):
    """Made-up records: three windows of two classes that one statistic tells apart."""
    monkeypatch.setattr(consumers, "FOREST_ROWS", most)
    lines = [",".join(["7", *[str(i % 2 * 9 + 1)] * 114, ("syn", "udp")[i % 2]]) for i in range(60)]
    rows = [(("flows-train", "flows-test")[i % 4 // 2], 0, i, str(i), line, i // 20 * 10) for i, line in enumerate(lines)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, s long")
    records.withColumn("ts", F.timestamp_seconds("s")).drop("s").coalesce(1).write.parquet(str(tmp_path / "stream_records.parquet"))
    found = streams.stream_incremental_ensemble(spark, str(tmp_path), str(tmp_path / "out")).orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in found] == [(10, 1, 1.0), (10, 2, 1.0), (10, 3, 1.0)]
