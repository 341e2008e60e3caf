"""The incremental ensemble: one small forest per batch, weighted and combined by vote.

For each batch i in order (read once and cached), and each trial:

1. split batch i's labelled train rows 70/30 by a hash of (seed, trial, batch, row_id);
2. fit a forest (2 entropy trees, depth 20, 34 bins) on the 70% and score it on
   the 30% (holdout accuracy a, error count e);
3. weigh it: Weibull 3a^2 2.71^(-a^3) 1.04^i, or log10(max(e, 1));
4. store the model;
5. score batch i's test rows with member i alone and with members 0..i by
   weighted vote (greatest positive total, ties to the lowest code, else 0);
6. commit the batch's ledger record: weight, holdout counts, model paths, the
   curve row and the confusion counts (the record is the commit point).

Earlier batches are never reread: old members are applied to the new test
rows only.  The driver holds models and scalars; every row-level step is a
Spark job.  A rerun resumes after the last batch in the ledger: stored members
are loaded, not refitted, and batches already on the curve are not rescored.
Optionally a student forest is fitted per batch on the test rows labelled by
member i and joins the ensemble with member i's weight.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayesModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.functions.classes import NUM_CLASSES
from flowlearn.functions.hashing import salt, uniform
from flowlearn.functions.votes import class_totals_from_columns, positive_argmax
from flowlearn.functions.weights import log_error_value, weibull_value
from flowlearn.operators.learners import NaiveBayesClassifier, fit_forest, predict, predict_many
from flowlearn.operators.ledger import read_keyed, write_keyed_part
from flowlearn.session import work_dir


@dataclass
class Member:
    batch_id: int
    kind: str
    model: object
    weight: float | None
    codes: list[int] | None = None


LEARNERS = ("forest", "naive_bayes")
# Members applied in one pass over a batch's test rows.
MEMBERS_PER_GROUP = 40


def _fit(learner: str, rows: DataFrame, seed: int, k: int):
    """(model, codes): a forest over the ``k`` classes, or naive Bayes over the classes present."""
    if learner == "forest":
        return fit_forest(rows, seed=seed, k=k), None
    if learner == "naive_bayes":
        nb = NaiveBayesClassifier().fit(rows)
        return nb.model, nb.classes
    raise ValueError(f"learner must be one of {LEARNERS}")


def _load(learner: str, path: str):
    return (RandomForestClassificationModel if learner == "forest" else NaiveBayesModel).load(path)


def _forest_seed(seed: int, trial: int, batch: int, kind: str) -> int:
    return zlib.crc32(salt("forest", seed, trial, batch, kind).encode()) & 0x7FFFFFFF


def _weight(weighting: str, n_correct: int, n_eval: int, batch: int, denominator: int | None = None) -> float | None:
    """The member's weight; accuracy is n_correct over the holdout size, or over a fixed ``denominator``."""
    if n_eval == 0:
        return None
    if weighting == "weibull":
        return weibull_value(n_correct / (denominator or n_eval), batch)
    if weighting == "log_error":
        return log_error_value(n_eval - n_correct)
    raise ValueError("weighting must be weibull or log_error")


RECORD_SCHEMA = ("trial int, batch_id int, weight double, n_correct bigint, n_eval bigint, model_path string, "
                 "student_path string, n bigint, single_accuracy double, ensemble_accuracy double, "
                 "n_pseudo bigint, confusion array<bigint>, codes array<int>")


def by_batch(samples: DataFrame) -> DataFrame:
    """``samples`` written once with one folder per batch_id, so that each batch is then read without the others."""
    path = os.path.join(work_dir(samples.sparkSession, "batches"), "table")
    samples.write.partitionBy("batch_id").parquet(path)
    return samples.sparkSession.read.schema(samples.schema).parquet(path).select(*samples.columns)


def run_incremental(spark: SparkSession, samples: DataFrame, out_dir: str, trials: int = 1,
                    weighting: str = "weibull", with_student: bool = False, seed: int = 0,
                    holdout: float = 0.3, k: int = NUM_CLASSES, learner: str = "forest",
                    denominator: int | None = None) -> dict[str, DataFrame]:
    """Runs the incremental ensemble over ``samples`` (row_id, batch_id, role, x sanitised, label or null).

    Models go to ``models/``; each batch then commits one ledger record (member
    weight and holdout counts, model paths, the batch's curve row and its k*k
    confusion counts, all from one aggregate) under ``ledger/trial=/batch_id=``.
    At the end the curve and confusion tables are written beside the ledger.
    ``denominator`` fixes the holdout accuracy's divisor (e.g. 300) instead of
    the holdout's real size, which can give accuracies above 1.
    Returns the ledger and its ``curve``, ``confusion`` and ``students`` views.
    """
    ledger_dir = os.path.join(out_dir, "ledger")
    batches = sorted(r[0] for r in samples.select("batch_id").distinct().collect())
    done = read_keyed(spark, ledger_dir, ["trial", "batch_id", "weight", "model_path", "student_path", "codes"])
    stored = {} if done is None else {(r["trial"], r["batch_id"]): r for r in done.collect()}

    members: dict[int, list[Member]] = {trial: [] for trial in range(trials)}
    staged = None
    for b in batches:
        # batches in order, each read once and cached for every trial's fit, holdout and test passes
        batch = None
        for trial in range(trials):
            if (trial, b) in stored:
                row = stored[(trial, b)]
                codes = list(row["codes"]) if row["codes"] is not None else None
                if row["model_path"] is not None:
                    members[trial].append(Member(b, "member", _load(learner, row["model_path"]), row["weight"],
                                                 codes))
                if row["student_path"] is not None:
                    members[trial].append(Member(b, "student",
                                                 RandomForestClassificationModel.load(row["student_path"]),
                                                 row["weight"]))
                continue
            if staged is None:
                staged = by_batch(samples.where(F.col("batch_id").isin([i for i in batches if i >= b])))
            if batch is None:
                batch = staged.where(F.col("batch_id") == F.lit(b)).persist()
            record = _batch_step(spark, batch, members[trial], out_dir, trial, b, seed, holdout, weighting,
                                 denominator, learner, with_student, k)
            write_keyed_part(spark.createDataFrame([record], RECORD_SCHEMA), ledger_dir, {"trial": trial, "batch_id": b})
        if batch is not None:
            batch.unpersist()

    ledger = _read(spark, ledger_dir, RECORD_SCHEMA) if batches else spark.createDataFrame([], RECORD_SCHEMA)
    curve = (ledger.where(F.col("n") > 0)
             .select("trial", "batch_id", "n", "single_accuracy", "ensemble_accuracy",
                     (F.lit(1.0) - F.col("ensemble_accuracy")).alias("ensemble_error")))
    confusion = (ledger.where(F.col("n") > 0)
                 .select("trial", "batch_id", F.posexplode("confusion").alias("cell", "n"))
                 .select("trial", "batch_id", F.floor(F.col("cell") / F.lit(k)).cast("int").alias("label"),
                         (F.col("cell") % F.lit(k)).cast("int").alias("prediction"), "n"))
    students = ledger.where(F.col("student_path").isNotNull()).select("trial", "batch_id", "n_pseudo",
                                                                      "ensemble_accuracy")
    curve.write.mode("overwrite").parquet(os.path.join(out_dir, "curve"))
    confusion.write.mode("overwrite").parquet(os.path.join(out_dir, "confusion"))
    return {"ledger": ledger, "curve": curve, "confusion": confusion, "students": students}


def _batch_step(spark, batch: DataFrame, members: list[Member], out_dir: str, trial: int, b: int, seed: int,
                holdout: float, weighting: str, denominator: int | None, learner: str, with_student: bool,
                k: int) -> tuple:
    """Fits one trial's member for batch b, scores the batch's test rows and returns its ledger record.

    A batch without rows to fit on adds no member.  The earlier ones still score it, and
    its own accuracy is null.
    """
    part = uniform(salt("holdout", seed, trial, b), F.col("row_id")) < F.lit(1.0 - holdout)
    train = batch.where((F.col("role") == "train") & F.col("label").isNotNull()).withColumn("_fit", part)
    fit_rows = train.where("_fit")
    test = batch.where(F.col("role") == "test").select("row_id", "x", "label")
    weight, n_correct, n_eval, codes = None, 0, 0, None
    own_index, path, student_path, n_pseudo = None, None, None, None
    if not fit_rows.isEmpty():
        model, codes = _fit(learner, fit_rows, _forest_seed(seed, trial, b, "member"), k)
        held = predict(model, train.where(~F.col("_fit")), "p", codes=codes)
        h = held.agg(F.count("*").alias("n"), F.count_if(F.col("p") == F.col("label")).alias("c")).first()
        n_eval, n_correct = int(h["n"]), int(h["c"] or 0)
        weight = _weight(weighting, n_correct, n_eval, b, denominator)
        path = os.path.join(out_dir, "models", f"trial={trial}", f"batch={b}", "member")
        model.write().overwrite().save(path)
        own, own_index = Member(b, "member", model, weight, codes), len(members)
        members.append(own)
        if with_student and not test.isEmpty():
            student_path = os.path.join(out_dir, "models", f"trial={trial}", f"batch={b}", "student")
            members.append(_student(test, own, student_path, _forest_seed(seed, trial, b, "student")))
            n_pseudo = test.count()
    s = _score(test.where(F.col("label").isNotNull()), members, own_index, k)
    return (trial, b, weight, n_correct, n_eval, path, student_path, s["n"], s["single"], s["ens"],
            n_pseudo, [int(s[f"c{i}"]) for i in range(k * k)], codes)


def _score(rows: DataFrame, members: list[Member], own_index: int | None, k: int):
    """One aggregate over the batch's labelled test rows: count, both accuracies and the k*k confusion cells."""
    tcols = [f"t{c}" for c in range(k)]
    scored = rows.select("x", "label", F.lit(None).cast("int").alias("single"), *[F.lit(0.0).alias(t) for t in tcols])
    groups = [range(at, min(at + MEMBERS_PER_GROUP, len(members))) for at in range(0, len(members), MEMBERS_PER_GROUP)]
    cached = None
    for group in groups:
        # Each group adds to the class totals of those before it, so the plan doesn't grow with the ensemble.
        cols = [f"p{j}" for j in group]
        voted = predict_many([members[j].model for j in group], scored, cols, codes=[members[j].codes for j in group])
        voting = [j for j in group if members[j].weight is not None]
        totals = class_totals_from_columns([f"p{j}" for j in voting], [members[j].weight for j in voting], k)
        single = F.col(f"p{own_index}") if own_index in group else F.col("single")
        scored = voted.select("x", "label", single.alias("single"), *[
            (F.col(t) + F.coalesce(total, F.lit(0.0))).alias(t) for t, total in zip(tcols, totals)])
        if group is not groups[-1]:
            scored = scored.persist()
            scored.count()
            if cached is not None:
                cached.unpersist()
            cached = scored
    scored = scored.select("label", "single", positive_argmax([F.col(n) for n in tcols]).alias("prediction"))
    label, pred = F.col("label"), F.col("prediction")
    cells = [F.count_if((label == F.lit(a)) & (pred == F.lit(p))).alias(f"c{a * k + p}")
             for a in range(k) for p in range(k)]
    found = scored.agg(F.count("*").alias("n"),
                       F.avg((F.col("single") == label).cast("double")).alias("single"),
                       F.avg((pred == label).cast("double")).alias("ens"), *cells).first()
    if cached is not None:
        cached.unpersist()
    return found


def _student(test: DataFrame, own: Member, path: str, seed: int) -> Member:
    """A forest fitted on every test row of the batch, labelled by the batch's member."""
    pseudo = predict(own.model, test, "label_pseudo", codes=own.codes).select(
        "x", F.col("label_pseudo").alias("label"))
    model = fit_forest(pseudo, seed=seed)
    model.write().overwrite().save(path)
    return Member(own.batch_id, "student", model, own.weight)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.parquet(path).selectExpr(*[f"cast({f.split()[0]} as {f.split(' ', 1)[1]}) as {f.split()[0]}"
                          for f in schema.split(", ")])
