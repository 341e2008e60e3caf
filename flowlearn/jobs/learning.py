"""Jobs that fit models: single learners, the ensembles and the retrain-from-scratch baselines.

Predictions of fitted models depend on the solver and the partitioning, so
these jobs are checked by laws and accuracy floors rather than exact rows;
naive Bayes is the exception, with a closed form.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.functions.classes import BOT_CLASS_NAMES, label_code
from flowlearn.functions.hashing import salt, uniform
from flowlearn.jobs.bot import typed_flows
from flowlearn.operators import learners, scoring
from flowlearn.operators.features import sanitize
from flowlearn.operators.learners import timed
from flowlearn.operators.sampling import random_split
from flowlearn.plans import backfill, boosting, committees, incremental
from flowlearn.session import work_dir
from flowlearn.sources import bot_flows
from flowlearn.sources.tables import labelled, read_members, read_table, read_votes, sample_labels

# Models applied in one pass over the rows.
MODELS_PER_PASS = 40


def samples(spark: SparkSession, data_dir: str, sanitized: bool = True, labelled_only: bool = True) -> DataFrame:
    """row_id, batch_id, role, x, label from the sample table (x sanitised by default)."""
    s = labelled(read_table(spark, data_dir, "flow_samples").select("row_id", "batch_id", "role", "x", "label_name"))
    if sanitized:
        s = s.withColumn("x", sanitize(F.col("x")))
    if labelled_only:
        s = s.where(F.col("label").isNotNull())
    return s.drop("label_name")


# ---------------------------------------------------------------- incremental ensembles

def incremental_ensemble(spark: SparkSession, data_dir: str, trials: int = 1, out_dir: str | None = None,
                         seed: int = 0) -> DataFrame:
    """Per trial and batch: newest forest against the Weibull-weighted ensemble on the batch's test rows."""
    out_dir = out_dir or work_dir(spark, "incremental")
    return incremental.run_incremental(spark, samples(spark, data_dir), out_dir, trials, "weibull", seed=seed)["curve"]


def incremental_ensemble_nb(spark: SparkSession, data_dir: str, trials: int = 1, out_dir: str | None = None,
                            seed: int = 0) -> DataFrame:
    """The incremental ensemble with multinomial naive Bayes as the per-batch learner.

    Same split, Weibull weights and weighted vote as the forest run; naive
    Bayes has a closed form, so the whole curve is exactly reproducible.
    """
    out_dir = out_dir or work_dir(spark, "incremental-nb")
    return incremental.run_incremental(spark, samples(spark, data_dir), out_dir, trials, "weibull", seed=seed,
                                       learner="naive_bayes")["curve"]


def incremental_confusion(spark: SparkSession, data_dir: str, trials: int = 1, out_dir: str | None = None,
                          seed: int = 0) -> DataFrame:
    """The per-batch confusion matrices written by the incremental ensemble."""
    out_dir = out_dir or work_dir(spark, "incremental")
    return incremental.run_incremental(spark, samples(spark, data_dir), out_dir, trials, "weibull",
                                       seed=seed)["confusion"]


def incremental_ensemble_log_weights(spark: SparkSession, data_dir: str, trials: int = 1,
                                     out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """The comparison run: each forest weighted by log10 of its holdout error count."""
    out_dir = out_dir or work_dir(spark, "incremental-log")
    return incremental.run_incremental(spark, samples(spark, data_dir), out_dir, trials, "log_error",
                                       seed=seed)["curve"]


def student_model(spark: SparkSession, data_dir: str, trials: int = 1, out_dir: str | None = None,
                  seed: int = 0) -> DataFrame:
    """Incremental ensemble where each batch also adds a student forest fitted on teacher-labelled test rows."""
    out_dir = out_dir or work_dir(spark, "student")
    rows = samples(spark, data_dir, labelled_only=False)
    return incremental.run_incremental(spark, rows, out_dir, trials, "weibull", with_student=True,
                                       seed=seed)["students"]


def bot_flows_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """The incremental ensemble on the named-column traffic table with its own five classes, one file a batch.

    Half of the rows of a file test.  Models, ledger and a five-class confusion matrix per batch are stored in ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "bot-ensemble")
    flows = read_table(spark, data_dir, "bot_flows").dropDuplicates(["source_file", "line_no"])
    rows = bot_flows.assemble(bot_flows.cast_features(flows))
    row_id = F.xxhash64("source_file", "line_no")
    role = F.when(uniform(salt("bot-test", seed), row_id) < F.lit(0.5), "test").otherwise("train")
    rows = rows.select(row_id.alias("row_id"), F.regexp_extract("source_file", r"train(\d+)\.csv$", 1).try_cast("int").alias("batch_id"),
                       role.alias("role"), sanitize(F.col("features")).alias("x"), label_code(F.col("label"), BOT_CLASS_NAMES).alias("label"))
    return backfill.run_backfill(rows.where("batch_id is not null and label is not null"), out_dir, len(BOT_CLASS_NAMES), seed)


def score_members(spark: SparkSession, data_dir: str, member_ids: list[int] | None = None, seed: int = 0,
                  threads: int = 8) -> DataFrame:
    """Every member of the registry, or those asked for, applied to every sample row: member_id, row_id, prediction.

    A member is fitted anew on its batch's labelled train rows, a forest as in ``random_forest`` and a tree or
    stump as in ``decision_tree``.  Members of the same learner and batch share one fit and one column of
    predictions.  A member whose batch has no labelled train rows predicts null.
    """
    registry = read_members(spark, data_dir).select("member_id", "learner", "batch_id").distinct()
    if member_ids is not None:
        registry = registry.where(F.col("member_id").isin(*member_ids))
    shared: dict[tuple[bool, int], list[int]] = {}
    for m in registry.orderBy("member_id").collect():
        shared.setdefault((m["learner"] == "forest", m["batch_id"]), []).append(m["member_id"])

    def fit(key: tuple[bool, int]):
        forest, batch = key
        rows = samples(spark, data_dir, sanitized=forest).where((F.col("batch_id") == batch) & (F.col("role") == "train"))
        if rows.isEmpty():
            return None
        if not forest:
            return learners.fit_tree(rows)
        part = rows.where(uniform(salt("holdout", seed, 0, batch), F.col("row_id")) < F.lit(0.7))
        return learners.fit_forest(rows if part.isEmpty() else part, seed=seed)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        models = dict(zip(shared, pool.map(fit, shared)))
    scored = spark.createDataFrame([], "member_id int, row_id bigint, prediction int")
    table = read_table(spark, data_dir, "flow_samples")
    for forest in (True, False):
        rows = table.select("row_id", (sanitize(F.col("x")) if forest else F.col("x")).alias("x"))
        keys = [k for k in shared if k[0] == forest]
        for start in range(0, len(keys), MODELS_PER_PASS):
            part = keys[start:start + MODELS_PER_PASS]
            fitted = [k for k in part if models[k] is not None]
            votes = [F.struct(F.lit(member).cast("int").alias("member_id"), (
                F.col(f"p{k[1]}") if models[k] is not None else F.lit(None)).cast("int").alias("prediction"))
                for k in part for member in shared[k]]
            some = learners.predict_many([models[k] for k in fitted], rows, [f"p{k[1]}" for k in fitted])
            scored = scored.unionByName(some.select("row_id", F.inline(F.array(*votes))))
    return scored


# ---------------------------------------------------------------- single learners

def decision_tree(spark: SparkSession, data_dir: str, batch: int = 0, depth: int = 3, bins: int = 32,
                  out_dir: str | None = None) -> DataFrame:
    """A gini tree over six classes fitted on one batch's labelled train rows, predicting its test rows."""
    out_dir = out_dir or work_dir(spark, "decision-tree")
    s = samples(spark, data_dir, sanitized=False).where(F.col("batch_id") == F.lit(batch))
    model = learners.fit_tree(s.where(F.col("role") == "train"), depth=depth, bins=bins, impurity="gini")
    model.write().overwrite().save(os.path.join(out_dir, "tree"))
    return learners.predict(model, s.where(F.col("role") == "test"), "prediction").select(
        "row_id", "prediction", "label")


def random_forest(spark: SparkSession, data_dir: str, batch: int = 0, seed: int = 0,
                  out_dir: str | None = None) -> DataFrame:
    """The per-batch member: a two-tree entropy forest on 70% of a batch's train rows, scored on the rest and the test rows."""
    out_dir = out_dir or work_dir(spark, "random-forest")
    s = samples(spark, data_dir).where(F.col("batch_id") == F.lit(batch))
    fit = uniform(salt("holdout", seed, 0, batch), F.col("row_id")) < F.lit(0.7)
    train = s.where(F.col("role") == "train").withColumn("_fit", fit)
    model = learners.fit_forest(train.where("_fit"), seed=seed)
    model.write().overwrite().save(os.path.join(out_dir, "forest"))
    rows = (train.where(~F.col("_fit")).drop("_fit").withColumn("role", F.lit("holdout"))
            .unionByName(s.where(F.col("role") == "test")))
    return learners.predict(model, rows, "prediction").select("row_id", "role", "prediction", "label")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) fitted on all labelled train rows, predicting labelled test rows."""
    s = samples(spark, data_dir)
    nb = learners.NaiveBayesClassifier().fit(s.where(F.col("role") == "train"))
    return nb.predict(s.where(F.col("role") == "test"), "prediction").select("row_id", "prediction", "label")


def linear_svm(spark: SparkSession, data_dir: str, batches: list[int] | None = None) -> DataFrame:
    """One-vs-rest linear SVMs (100 iterations, regularisation 0.01) fitted on labelled train rows."""
    s = samples(spark, data_dir)
    train = s.where(F.col("role") == "train")
    if batches is not None:
        train = train.where(F.col("batch_id").isin(*batches))
    svm = learners.LinearSVMClassifier().fit(train)
    return svm.predict(s.where(F.col("role") == "test"), "prediction").select("row_id", "prediction", "label")


def _baseline(name: str):
    if name == "naive_bayes":
        return learners.NaiveBayesClassifier()
    if name == "linear_svm":
        return learners.LinearSVMClassifier()
    if name == "mlp":
        return learners.PerceptronClassifier(hidden=(100,), max_iter=200, seed=1234)
    raise ValueError("learner must be naive_bayes, linear_svm or mlp")


def retrain_baselines(spark: SparkSession, data_dir: str, learner: str = "naive_bayes",
                      out_dir: str | None = None, threads: int = 4) -> DataFrame:
    """At each step i, refit the learner on labelled train rows of batches 0..i and score batch i's test rows.

    The training set grows by whole batches; fit seconds per step are written
    beside the accuracies (with concurrent steps they include waiting for
    shared executors).
    """
    out_dir = out_dir or work_dir(spark, "baselines")
    s = incremental.by_batch(samples(spark, data_dir))
    steps = sorted(r[0] for r in s.select("batch_id").distinct().collect())

    def step(i):
        train = s.where((F.col("role") == "train") & (F.col("batch_id") <= F.lit(i)))
        test = s.where((F.col("role") == "test") & (F.col("batch_id") == F.lit(i)))
        if train.isEmpty():
            return None
        model, secs = timed(_baseline(learner).fit, train)
        r = (model.predict(test, "prediction")
             .agg(F.count("*").alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a"))
             .first())
        return (learner, int(i), int(r["n"]), float(r["a"]), float(secs)) if r["n"] else None

    # steps are independent refits, so they run as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=threads) as pool:
        out = [r for r in pool.map(step, steps) if r is not None]
    table = spark.createDataFrame(out, "learner string, step int, n bigint, accuracy double, fit_seconds double")
    table.write.mode("overwrite").parquet(os.path.join(out_dir, "steps"))
    return spark.read.parquet(os.path.join(out_dir, "steps")).select("learner", "step", "n", "accuracy")


# ---------------------------------------------------------------- named-column table learners

def _complete_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = typed_flows(spark, data_dir)
    return rows.where(~F.exists("features", lambda v: v.isNull()))


def mlp(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A 10-100-K perceptron (200 iterations, seed 1234) fitted on the complete rows and predicting them."""
    out_dir = out_dir or work_dir(spark, "mlp")
    rows = _complete_flows(spark, data_dir).persist()
    k = int(rows.agg(F.max("label_index")).first()[0]) + 1
    model, secs = timed(learners.PerceptronClassifier(hidden=(100,), max_iter=200, seed=1234).fit,
                        rows, "features", "label_index", k)
    spark.createDataFrame([(float(secs),)], "fit_seconds double").write.mode("overwrite").parquet(
        os.path.join(out_dir, "fit_time"))
    return model.predict(rows, "prediction", "features").select("source_file", "line_no", "label_index",
                                                                 "prediction")


def holdout_perceptron(spark: SparkSession, data_dir: str, seed: int = 1234) -> DataFrame:
    """Typed rows split 80/20; a 10-5-30-K perceptron fitted on the 80%; accuracy on the 20%."""
    rows = _complete_flows(spark, data_dir).withColumn(
        "_key", F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string")))
    rows = random_split(rows, (0.8, 0.2), seed, key="_key").persist()
    k = int(rows.agg(F.max("label_index")).first()[0]) + 1
    train, test = rows.where(F.col("part") == 0), rows.where(F.col("part") == 1)
    model = learners.PerceptronClassifier(hidden=(5, 30), max_iter=1000, seed=seed, block_size=128,
                                          tol=1e-5).fit(train, "features", "label_index", k)
    scored = model.predict(test, "prediction", "features")
    s = scored.agg(F.count("*").alias("n"),
                   F.avg((F.col("prediction") == F.col("label_index")).cast("double")).alias("a")).first()
    n_train = train.count()
    return spark.createDataFrame([(n_train + int(s["n"]), n_train, int(s["n"]), s["a"])],
                                 "n_rows bigint, n_train bigint, n_test bigint, accuracy double")


# ---------------------------------------------------------------- boosting and committees

def boosted_ensemble(spark: SparkSession, data_dir: str, batch: int = 0, rounds: int = 30,
                     out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Boosted depth-3 trees over one batch's labelled train rows, scoring its test rows each round."""
    out_dir = out_dir or work_dir(spark, "boosting")
    s = samples(spark, data_dir, sanitized=False).where(F.col("batch_id") == F.lit(batch))
    return boosting.boosted_ensemble(spark, s.where(F.col("role") == "train"), s.where(F.col("role") == "test"),
                                     out_dir, rounds=rounds, seed=seed)


def boosting_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting rounds replayed over the logged votes of the boosting members."""
    votes, labels = read_votes(spark, data_dir), sample_labels(spark, data_dir)
    members = read_members(spark, data_dir, "boosting").select("member_id", "position")
    rows = scoring.boosting_rows(votes, labels, members)
    return boosting.replay(spark, rows, votes, members)


def self_training_committees(spark: SparkSession, data_dir: str, attempts: int = 30, trust: float | None = None,
                             out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Committees of stumps on batch 0's labelled train rows plus teacher-labelled test batches 0..6."""
    out_dir = out_dir or work_dir(spark, "committees")
    s = samples(spark, data_dir, sanitized=False, labelled_only=False)
    lab = s.where((F.col("batch_id") == 0) & (F.col("role") == "train") & F.col("label").isNotNull())
    tests = [(b, s.where((F.col("batch_id") == F.lit(b)) & (F.col("role") == "test"))) for b in range(7)]
    return committees.self_training(spark, lab, tests, out_dir, attempts=attempts, trust=trust, seed=seed)

