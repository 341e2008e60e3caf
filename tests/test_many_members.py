"""The incremental ensemble with many members, with five classes and with batches too small to split."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowlearn.jobs import learning
from flowlearn.operators.learners import fit_tree
from flowlearn.plans import incremental
from flowlearn.plans.backfill import run_backfill
from flowlearn.sources.tables import read_table
from tests.conftest import data_root


def test_groups_of_members_vote_as_one_pass_does(spark, monkeypatch):
    rows = spark.createDataFrame([([float(i % 7), float(i % 5)], i % 6) for i in range(200)], "x array<double>, label int")
    models = [fit_tree(rows.where(F.pmod(F.hash("x"), F.lit(3)) != i), depth=2, k=6) for i in range(3)]
    members = [incremental.Member(i, "member", models[i % 3], 1.0 + i % 4 if i % 11 else None) for i in range(60)]
    monkeypatch.setattr(incremental, "MEMBERS_PER_GROUP", 60)
    whole = incremental._score(rows, members, 50, 6)
    monkeypatch.setattr(incremental, "MEMBERS_PER_GROUP", 7)
    assert incremental._score(rows, members, 50, 6) == whole
    monkeypatch.setattr(incremental, "MEMBERS_PER_GROUP", 40)
    many = incremental._score(rows, members * 5, 50, 6)
    assert many == whole


def test_the_named_column_table_has_its_own_classes(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.1")
    found = learning.bot_flows_ensemble(spark, tables, str(tmp_path)).orderBy("batch_id").toPandas()
    assert len(found) > 1 and (found.n == found.n_train + found.n_test).all()
    lines = read_table(spark, tables, "bot_flows").dropDuplicates(["source_file", "line_no"])
    assert found.n.sum() <= lines.where("label in ('DDoS', 'DoS', 'Normal', 'Reconnaissance', 'Theft')").count()
    tested = found[found.n_test > 0]
    assert tested.ensemble_accuracy.between(0, 1).all() and tested.ensemble_accuracy.mean() > max(0.8, tested.single_accuracy.mean())
    confusion = spark.read.parquet(os.path.join(str(tmp_path), "confusion"))
    assert confusion.groupBy("batch_id").count().where("count <> 25").isEmpty()
    assert confusion.agg(F.sum("n")).first()[0] == found.n_test.sum()


def test_a_batch_too_small_to_split_serves_whole(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0, "train", [0.0, 1.0], 2), (2, 0, "test", [0.0, 1.0], 2), (3, 1, "test", [0.0, 1.0], 2)],
                                 "row_id long, batch_id int, role string, x array<double>, label int")
    found = {r["batch_id"]: r for r in run_backfill(rows, str(tmp_path), 5).collect()}
    assert {b: tuple(r)[1:4] for b, r in found.items()} == {0: (2, 1, 1), 1: (1, 0, 1)}
    # How well a forest does on a single row is up to its bootstrap; that it exists is not.
    assert found[0]["single_accuracy"] is not None and found[1]["single_accuracy"] is None
    assert all(r["ensemble_accuracy"] is not None for r in found.values())
    ledger = spark.read.parquet(str(tmp_path / "ledger")).collect()
    assert [(r["batch_id"], r["n_eval"]) for r in ledger] == [(0, 1)] and ledger[0]["log_weight"] is not None
