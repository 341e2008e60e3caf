"""Learners and ensembles: exact naive Bayes, accuracy floors, fixed counts and laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlearn.jobs import learning, votes
from flowlearn.sources.tables import read_table


def _labelled(spark, data_dir):
    return learning.samples(spark, data_dir).select("row_id", "role", "batch_id", "x", "label").toPandas()


def test_naive_bayes_matches_closed_form(spark, sf_small):
    got = {r["row_id"]: r["prediction"] for r in learning.naive_bayes(spark, sf_small).collect()}
    pdf = _labelled(spark, sf_small)
    train, test = pdf[pdf.role == "train"], pdf[pdf.role == "test"]
    x = np.nan_to_num(np.stack(train.x.values))
    y = train.label.values
    classes = np.unique(y)
    d = x.shape[1]
    prior = np.log((np.array([(y == c).sum() for c in classes]) + 1.0) / (len(y) + len(classes)))
    sums = np.stack([x[y == c].sum(axis=0) for c in classes])
    theta = np.log((sums + 1.0) / (sums.sum(axis=1, keepdims=True) + d))
    scores = np.nan_to_num(np.stack(test.x.values)) @ theta.T + prior
    want = dict(zip(test.row_id.values, classes[np.argmax(scores, axis=1)]))
    assert len(got) == len(want)
    agree = np.mean([got[k] == want[k] for k in want])
    assert agree == 1.0


def test_decision_tree_beats_largest_class(spark, sf_small):
    out = learning.decision_tree(spark, sf_small).toPandas()
    acc = (out.prediction == out.label).mean()
    assert acc > out.label.value_counts(normalize=True).max() + 0.1


def test_linear_svm_and_forest_predict_known_classes(spark, sf_small):
    svm = learning.linear_svm(spark, sf_small).toPandas()
    assert svm.prediction.between(0, 5).all() and len(svm) > 0
    rf = learning.random_forest(spark, sf_small).toPandas()
    assert set(rf.role) == {"holdout", "test"} and rf.prediction.between(0, 5).all()


def test_incremental_ensemble_counts_are_fixed(spark, sf_tiny):
    curve = learning.incremental_ensemble(spark, sf_tiny).toPandas()
    pdf = _labelled(spark, sf_tiny)
    n_test = pdf[pdf.role == "test"].groupby("batch_id").size()
    for r in curve.itertuples():
        assert r.n == n_test[r.batch_id]
        assert 0.0 <= r.ensemble_accuracy <= 1.0
        assert r.ensemble_error == pytest.approx(1.0 - r.ensemble_accuracy)


def test_incremental_resume_does_not_refit(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "run")
    a = learning.incremental_ensemble(spark, sf_tiny, out_dir=out).toPandas().sort_values("batch_id")
    ledger_files = sorted(p.name for p in (tmp_path / "run" / "ledger").rglob("*.parquet"))
    b = learning.incremental_ensemble(spark, sf_tiny, out_dir=out).toPandas().sort_values("batch_id")
    assert ledger_files == sorted(p.name for p in (tmp_path / "run" / "ledger").rglob("*.parquet"))
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))


def test_boosting_replay_laws(spark, sf_small):
    rounds = learning.boosting_replay(spark, sf_small).toPandas()
    w = votes.boosting_weights(spark, sf_small).toPandas().sort_values("position")
    assert rounds.iloc[0].epsilon == pytest.approx(w.iloc[0].epsilon)
    assert ((rounds.epsilon >= 1e-10) & (rounds.epsilon <= 1 - 1e-10)).all()
    assert list(rounds["round"]) == list(range(len(rounds)))


def test_retrain_baselines_grow_by_batch(spark, sf_tiny):
    out = learning.retrain_baselines(spark, sf_tiny).toPandas()
    pdf = _labelled(spark, sf_tiny)
    tests = pdf[pdf.role == "test"].groupby("batch_id").size()
    assert (out.learner == "naive_bayes").all()
    assert sorted(out.step) == sorted(tests.index)
    assert all(r.n == tests[r.step] for r in out.itertuples())
    assert out.accuracy.between(0, 1).all()


def test_committees_ledger(spark, sf_tiny):
    out = learning.self_training_committees(spark, sf_tiny, attempts=3).toPandas()
    assert sorted(out.committee_id) == list(range(8))
    assert out.n_members.between(0, 3).all() and out.weight.dropna().between(0, 1).all()


def test_holdout_perceptron_split(spark, sf_small):
    r = learning.holdout_perceptron(spark, sf_small).first()
    assert r["n_train"] + r["n_test"] == r["n_rows"] and 0 <= r["accuracy"] <= 1


def test_score_members_one_prediction_per_member_and_row(spark, sf_tiny):
    out = learning.score_members(spark, sf_tiny)
    n_rows = read_table(spark, sf_tiny, "flow_samples").count()
    n_members = out.select("member_id").distinct().count()
    assert out.count() == n_rows * n_members
    assert out.groupBy("row_id", "member_id").count().where(F.col("count") > 1).count() == 0


def test_boosted_ensemble_laws(spark, sf_tiny):
    out = learning.boosted_ensemble(spark, sf_tiny, rounds=4).orderBy("round").toPandas()
    assert 1 <= len(out) <= 4 and list(out["round"]) == list(range(len(out)))
    assert ((out.epsilon >= 1e-10) & (out.epsilon <= 1 - 1e-10)).all()
    assert np.allclose(out.vote_weight, np.log((1 - out.epsilon) / out.epsilon))
    assert out.test_accuracy.between(0, 1).all()
    if len(out) < 4:
        assert out.ensemble_error.iloc[-1] == 0.0


def test_student_model_counts_every_test_row(spark, sf_tiny):
    out = learning.student_model(spark, sf_tiny).toPandas()
    rows = read_table(spark, sf_tiny, "flow_samples").where("role = 'test'").groupBy("batch_id").count().toPandas()
    n_test = dict(zip(rows.batch_id, rows["count"]))
    assert len(out) > 0
    for r in out.itertuples():
        assert r.n_pseudo == n_test[r.batch_id]
        assert 0.0 <= r.ensemble_accuracy <= 1.0


def test_accuracy_floors(spark, sf_small):
    m = learning.mlp(spark, sf_small).toPandas()
    assert (m.prediction == m.label_index).mean() > m.label_index.value_counts(normalize=True).max() + 0.1
    s = learning.linear_svm(spark, sf_small).toPandas()
    assert (s.prediction == s.label).mean() > s.label.value_counts(normalize=True).max() + 0.1
    r = learning.random_forest(spark, sf_small).toPandas()
    t = r[r.role == "test"]
    assert (t.prediction == t.label).mean() > t.label.value_counts(normalize=True).max() + 0.1


def test_forest_curve_matches_its_stored_members(spark, sf_tiny, tmp_path):
    import os

    from pyspark.ml.classification import RandomForestClassificationModel

    from flowlearn.operators.learners import predict

    out = str(tmp_path / "run")
    curve = learning.incremental_ensemble(spark, sf_tiny, out_dir=out).toPandas().set_index("batch_id")
    ledger = spark.read.parquet(os.path.join(out, "ledger")).toPandas().sort_values("batch_id")
    rows = learning.samples(spark, sf_tiny).where("role = 'test'")
    for b in curve.index:
        test = rows.where(F.col("batch_id") == int(b)).select("row_id", "x", "label")
        votes = test.select("row_id", "label").toPandas().set_index("row_id")
        members = ledger[ledger.batch_id <= b]
        for m in members.itertuples():
            p = predict(RandomForestClassificationModel.load(m.model_path), test, "p").select("row_id", "p").toPandas()
            votes[f"m{m.batch_id}"] = p.set_index("row_id").p
        totals = np.zeros((len(votes), 6))
        for m in members.itertuples():
            if m.weight is not None and not np.isnan(m.weight):
                for c in range(6):
                    totals[:, c] += np.where(votes[f"m{m.batch_id}"].values == c, m.weight, 0.0)
        totals = np.round(totals, 6)
        best = totals.max(axis=1)
        ens = np.where(best > 0, totals.argmax(axis=1), 0)
        assert curve.loc[b, "n"] == len(votes)
        assert curve.loc[b, "ensemble_accuracy"] == pytest.approx((ens == votes.label.values).mean())
        assert curve.loc[b, "single_accuracy"] == pytest.approx((votes[f"m{b}"] == votes.label).mean())
