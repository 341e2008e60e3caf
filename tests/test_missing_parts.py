"""Batches and classes that are missing some of their rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlearn.functions.numbers import lenient_double
from flowlearn.functions.weights import log_weibull_value
from flowlearn.jobs import learning
from flowlearn.operators.learners import LinearSVMClassifier
from flowlearn.sources.tables import read_members, read_table
from flowlearn.streaming.consumers import member_log_weight


def test_a_batch_without_a_new_member_keeps_its_row(spark, sf_tiny):
    tested = learning.samples(spark, sf_tiny).where("role = 'test'").select("batch_id").distinct()
    curve = learning.incremental_ensemble(spark, sf_tiny, seed=1).collect()
    assert sorted(r["batch_id"] for r in curve) == sorted(r["batch_id"] for r in tested.collect())
    assert all(r["ensemble_accuracy"] is not None for r in curve)


def test_svm_predicts_only_the_classes_present(spark):
    rows = spark.createDataFrame([([float(i % 2), 1.0], 3 * (i % 2)) for i in range(20)], "x array<double>, label int")
    found = LinearSVMClassifier().fit(rows).predict(rows, "p").select("label", "p").collect()
    assert all(r["p"] == r["label"] for r in found)
    one = rows.where("label = 3")
    assert {r["p"] for r in LinearSVMClassifier().fit(one).predict(rows, "p").collect()} == {3}


def test_every_member_scores_every_row(spark, sf_tiny, tmp_path):
    """All kinds of members score all rows; one whose batch has no labelled train rows predicts null."""
    for name in ("flow_samples", "members"):
        read_table(spark, sf_tiny, name).where("batch_id < 3").withColumn(
            *(("label_name", F.when(F.expr("batch_id = 2 and role = 'train'"), None).otherwise(F.col("label_name")))
              if name == "flow_samples" else ("n_train", F.col("n_train")))).write.parquet(str(tmp_path / f"{name}.parquet"))
    members, rows = read_members(spark, str(tmp_path)), read_table(spark, str(tmp_path), "flow_samples")
    votes = learning.score_members(spark, str(tmp_path)).persist()
    assert members.select("run_kind").distinct().count() == 3
    pairs = members.select("member_id").crossJoin(rows.select("row_id"))
    assert votes.count() == pairs.count() and votes.select("member_id", "row_id").exceptAll(pairs).isEmpty()
    empty = {r["member_id"] for r in members.where("batch_id = 2").collect()}
    assert {r["member_id"] for r in votes.where("prediction is null").select("member_id").distinct().collect()} == empty
    some = learning.score_members(spark, str(tmp_path), member_ids=[r[0] for r in members.select("member_id").take(2)])
    assert some.exceptAll(votes).isEmpty() and some.select("member_id").distinct().count() == 2


def test_named_column_numbers_begin_with_a_digit(spark):
    row = spark.createDataFrame([(t,) for t in (".5", "0.5", "-5.", "1e3")], "t string")
    assert [r[0] for r in row.select(lenient_double(F.col("t"))).collect()] == [None, 0.5, -5.0, 1000.0]


def test_stream_weights_grow_with_the_member_number():
    assert member_log_weight(3, 4, 2) == pytest.approx(log_weibull_value(0.75, 2))
    assert member_log_weight(0, 4, 2) == float("-inf") and member_log_weight(0, 0, 2) is None
