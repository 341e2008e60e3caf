"""Idempotent landing, gap-free numbering, keyed upserts and stream restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlearn.jobs import streams
from flowlearn.operators import landing
from flowlearn.operators.ledger import upsert_by_key
from flowlearn.sources.tables import read_table
from flowlearn.streaming import records as R


def test_gap_free_index_matches_row_number(spark):
    df = spark.createDataFrame([(f"f{i % 7}", i) for i in range(500)], "file_path string, line_no long").repartition(5)
    got = landing.gap_free_index(df, ["file_path", "line_no"], partitions=4)
    want = df.withColumn("idx", F.row_number().over(Window.orderBy("file_path", "line_no")) - 1)
    assert got.select("file_path", "line_no", "idx").exceptAll(want.select("file_path", "line_no", "idx")).count() == 0
    assert sorted(r["idx"] for r in got.collect()) == list(range(500))


def test_upsert_by_key_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    rows = spark.createDataFrame([(1, 0.5), (2, 0.7)], "member_id int, weight double")
    upsert_by_key(spark, rows, path, "member_id")
    upsert_by_key(spark, rows, path, "member_id")
    upsert_by_key(spark, spark.createDataFrame([(2, 0.9)], "member_id int, weight double"), path, "member_id")
    got = {r["member_id"]: r["weight"] for r in spark.read.parquet(path).collect()}
    assert got == {1: 0.5, 2: 0.9}


def test_published_records_read_back_exactly(spark, sf_tiny):
    s = read_table(spark, sf_tiny, "flow_samples").select("row_id", "role", "x", "label_name")
    fields = R.to_records(s).select("key", F.split("value", ",", -1).alias("f"))
    assert fields.where(F.size("f") != 116).count() == 0
    parsed = fields.select(
        "key", F.element_at("f", -1).alias("name"),
        F.transform(F.slice("f", 1, 115), lambda v: F.when(v == "", None).otherwise(v.cast("double"))).alias("x2"))
    joined = parsed.join(s.select(F.col("row_id").cast("string").alias("key"), "x", "label_name"), "key")
    same_x = F.expr("aggregate(zip_with(x, x2, (p, q) -> (p is null and q is null) or p = q "
                    "or (isnan(p) and isnan(q))), true, (acc, v) -> acc and v)")
    mismatch = joined.where(~same_x | (F.coalesce(F.col("label_name"), F.lit("")) != F.col("name")))
    assert joined.count() == s.count() and mismatch.count() == 0


def test_stream_counts_survive_a_restart(spark, sf_small):
    out = tempfile.mkdtemp(prefix="counts-")
    first = streams.stream_batch_counts(spark, sf_small, out_dir=out)
    n1 = sorted(tuple(r) for r in first.collect())
    again = streams.stream_batch_counts(spark, sf_small, out_dir=out)
    assert sorted(tuple(r) for r in again.collect()) == n1
    raw = read_table(spark, sf_small, "stream_records").dropDuplicates(["topic", "partition", "offset"]).count()
    assert sum(r[2] for r in n1) == raw


def test_stream_records_match_batch_decode(spark, sf_small):
    got = streams.stream_records(spark, sf_small)
    want = R.decode(read_table(spark, sf_small, "stream_records").dropDuplicates(R.RECORD_KEY)).where("valid")
    assert got.count() == want.count()
    assert got.select(*R.RECORD_KEY).exceptAll(want.select(*R.RECORD_KEY)).count() == 0
