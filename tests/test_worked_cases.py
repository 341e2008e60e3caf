"""Small hand-worked cases for parsing, weights, votes, boosting and evaluation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flowlearn.functions.votes import class_totals_from_columns, positive_argmax, signed_argmax
from flowlearn.functions.weights import log_error_weight, weibull_weight, weibull_value
from flowlearn.operators import features, metrics, scoring
from flowlearn.plans.boosting import boosting_round, init_state


@pytest.mark.parametrize("acc,batch,weibull,log_err", [
    (0.0, 0, 0.0, 2.477121), (0.5, 0, 0.662125, 2.176091), (0.9, 0, 1.174821, 1.477121),
    (1.0, 0, 1.107011, 0.0), (0.9, 1, 1.221814, 1.477121), (0.9, 9, 1.672136, 1.477121)])
def test_member_weights_on_300_rows(spark, acc, batch, weibull, log_err):
    n_err = round(300 * (1 - acc))
    r = spark.range(1).select(weibull_weight(F.lit(acc), F.lit(batch)).alias("w"),
                              log_error_weight(F.lit(n_err)).alias("l")).first()
    assert r["w"] == pytest.approx(weibull, abs=1e-6)
    assert r["l"] == pytest.approx(log_err, abs=1e-6)
    assert weibull_value(acc, batch) == pytest.approx(weibull, abs=1e-6)


@pytest.mark.parametrize("preds,weights,v8,v9,v10", [
    ([1, 2, 2], [1.0, 0.6, 0.6], 2, 2, 2), ([1, 2, 2], [1.5, 0.6, 0.6], 2, 1, 1),
    ([4, 2], [1.0, 1.0], 2, 2, 2), ([3, 5], [-1.0, -2.0], 3, 0, 3)])
def test_vote_rules(spark, preds, weights, v8, v9, v10):
    cols = [F.lit(p) for p in preds]
    weighted = class_totals_from_columns(cols, weights)
    counts = class_totals_from_columns(cols, [1.0] * len(preds))
    r = spark.range(1).select(positive_argmax(counts).alias("v8"), positive_argmax(weighted).alias("v9"),
                              signed_argmax(weighted).alias("v10")).first()
    assert (r["v8"], r["v9"], r["v10"]) == (v8, v9, v10)


def test_one_boosting_round(spark):
    rows = spark.createDataFrame([(i, 1) for i in range(4)], "row_id long, label int")
    state = init_state(rows, F.lit(True))
    pred = F.when(F.col("row_id") < 3, F.lit(1)).otherwise(F.lit(0))
    new, st = boosting_round(state, pred)
    assert st["epsilon"] == pytest.approx(0.25) and st["ensemble_error"] == pytest.approx(0.25)
    assert st["beta"] == pytest.approx(1 / 3) and st["vote_weight"] == pytest.approx(math.log(3))
    w = [r["w"] for r in new.orderBy("row_id").collect()]
    assert w == pytest.approx([1 / 6, 1 / 6, 1 / 6, 1 / 2])
    raw, _ = boosting_round(state, pred, normalize=False)
    assert [r["w"] for r in raw.orderBy("row_id").collect()] == pytest.approx([1 / 12, 1 / 12, 1 / 12, 1 / 4])


def test_admission_at_chance(spark):
    scores = spark.createDataFrame([(1, 166, 1000), (2, 165, 1000)], "member_id int, n_correct long, n_eval long")
    got = {r["member_id"]: r["admitted"] for r in scoring.admit_members(scores).collect()}
    assert got == {1: True, 2: False}


def test_confusion_matrix_is_not_transposed(spark):
    preds = spark.createDataFrame([(0, 0, 0), (0, 0, 1), (0, 1, 1), (0, 2, 1)], "g int, label int, prediction int")
    cm = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(preds, ["g"], k=3).collect()}
    assert [[cm[(a, p)] for p in range(3)] for a in range(3)] == [[1, 1, 0], [0, 1, 0], [0, 1, 0]]
    acc = metrics.accuracy_of(preds, ["g"]).first()
    assert acc["accuracy"] == 0.5


def test_per_class_metrics_nulls(spark):
    preds = spark.createDataFrame([(0, 0, 0), (0, 1, 0)], "g int, label int, prediction int")
    m = {r["class"]: r for r in metrics.per_class_metrics(preds, ["g"], k=3).collect()}
    assert m[0]["precision"] == 0.5 and m[0]["recall"] == 1.0
    assert m[1]["precision"] is None and m[1]["recall"] == 0.0 and m[1]["f1"] is None
    assert m[2]["precision"] is None and m[2]["recall"] is None


def test_encode_labels_policies(spark):
    # Made-up names: one exact, one with a trailing blank, one full-width, one null.
    s = spark.createDataFrame([(1, "syn"), (2, "syn "), (3, "ＳＹＮ"), (4, None)], "row_id long, label_name string")
    assert [r["label"] for r in features.encode_labels(s, "skip").collect()] == [3]
    assert [r["label"] for r in features.encode_labels(s, "default").orderBy("row_id").collect()] == [3, 0, 0, 0]
    with pytest.raises(Exception):
        features.encode_labels(s, "error").collect()


def test_sanitize_laws(spark):
    s = spark.createDataFrame([([-3.0, -0.0, None, float("nan"), -2.5],)], "x array<double>")
    once = s.select(features.sanitize(F.col("x")).alias("x"))
    twice = once.select(features.sanitize(F.col("x")).alias("x"))
    a, b = once.first()["x"], twice.first()["x"]
    assert a[0] == 0.0 and a[1] == 0.0 and math.copysign(1, a[1]) == 1 and a[2] is None and math.isnan(a[3])
    assert a[4] == 2.5 and len(a) == 5
    assert a[:3] == b[:3] and a[4] == b[4]
