"""Intervals whose records arrive in several files, against the same records in one file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowlearn.jobs import streams
from flowlearn.sources.tables import read_table
from flowlearn.streaming import records as R


@pytest.fixture(autouse=True)
def one_file_a_batch(monkeypatch):
    monkeypatch.setattr(R, "BATCH_BYTES", 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The records of 12 ten-second intervals, once in one file and once dealt over three that arrive one by one."""
    root = tmp_path_factory.mktemp("records")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    source = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "stream_records").dropDuplicates(R.RECORD_KEY)
    second = F.pmod(F.xxhash64("topic", "offset"), F.lit(120)).cast("long")
    source = source.where("offset < 60").withColumn("ts", F.timestamp_seconds(F.lit(1_772_000_000) + second)).persist()
    source.coalesce(1).write.parquet(str(root / "one" / "stream_records.parquet"))
    for i in range(3):
        path = str(root / "several" / "stream_records.parquet")
        source.where(F.pmod(F.xxhash64("offset", "topic", F.lit(1)), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(path)
    return root


@pytest.mark.parametrize("job", ["stream_batch_counts", "stream_logistic_sgd"])
def test_files_do_not_matter(spark, tables, job):
    one, several = (sorted(tuple(r) for r in getattr(streams, job)(spark, str(tables / d)).collect()) for d in ("one", "several"))
    assert len(one) == len(several) > 10
    for a, b in zip(one, several):
        assert a[:2] == b[:2] and a[2] == b[2]


@pytest.mark.parametrize("job", ["stream_batch_counts", "stream_logistic_sgd", "stream_quarantine", "stream_predict", "stream_records"])
def test_small_files_share_a_micro_batch(spark, tables, tmp_path, monkeypatch, job):
    commits = []
    for most in (1, 1 << 30):
        monkeypatch.setattr(R, "BATCH_BYTES", most)
        out = tmp_path / str(most)
        getattr(streams, job)(spark, str(tables / "several"), out_dir=str(out))
        commits.append(len([f for f in os.listdir(out / "checkpoint" / "commits") if f.isdigit()]))
    assert commits == [3, 1]


def test_every_interval_is_counted_in_one_row(spark, tables, tmp_path):
    streams.stream_batch_counts(spark, str(tables / "several"), str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "counts"))
    assert stored.count() == stored.select("topic", "window_start").distinct().count() > 10


def test_each_interval_adds_a_weighted_member(spark, tables, tmp_path):
    got = streams.stream_incremental_ensemble(spark, str(tables / "several"), str(tmp_path)).orderBy("window_start").collect()
    valid = R.decode(read_table(spark, str(tables / "one"), "stream_records")).where("valid")
    starts = sorted(r[0] for r in valid.where(F.col("topic") == R.TRAIN_TOPIC).select(R.window_start(F.col("ts"))).distinct().collect())
    assert [r["n_members"] for r in got] == [sum(s <= r["window_start"] for s in starts) for r in got]
    ledger = spark.read.parquet(str(tmp_path / "ledger"))
    assert ledger.count() == len(starts) and ledger.where("log_weight is null").isEmpty()


def test_an_interval_waits_until_it_is_over(spark, tmp_path):
    """Made-up records: the first interval is over once a record is more than its lateness past its end."""
    def records(*seconds):
        rows = spark.createDataFrame([(R.TRAIN_TOPIC, 0, s, None, None, s) for s in seconds],
                                     "topic string, partition int, offset long, key string, value string, s long")
        return rows.withColumn("ts", F.timestamp_seconds("s")).drop("s")
    over = lambda rows, i: sorted(r["offset"] for r in R.settle(rows, i, str(tmp_path), 20).collect())
    assert over(records(1, 12, 29), 0) == []
    assert over(records(3, 31), 2) == [1, 3]
    assert over(records(), 4) == []
    assert over(records(90), 6) == [12, 29, 31]
    assert over(records(90), 6) == [12, 29, 31]
