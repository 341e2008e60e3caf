"""The incremental ensemble over batches that are all there already.

A member is fitted on its own batch alone, so the members of all batches are fitted side by side.  Then all
test rows are scored together, in passes of a few members that each add to the rows' class totals; a member
votes on the rows of its own batch and later ones only.  The result is that of taking the batches in turn,
but many small batches don't wait for each other.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlearn.functions.hashing import salt, uniform
from flowlearn.operators.learners import fit_forest, predict
from flowlearn.plans.incremental import by_batch
from flowlearn.session import stored
from flowlearn.streaming.consumers import member_log_weight, score_in_passes


def run_backfill(samples: DataFrame, out_dir: str, k: int, seed: int = 0, holdout: float = 0.3, threads: int = 8) -> DataFrame:
    """Per batch: n, n_train, n_test, the accuracy of its own member and that of all members so far on its test rows.

    ``samples`` has row_id, batch_id, role, x (sanitised) and label from 0 to k - 1.  A batch's train rows are split
    at random into those to fit on and the holdout; where a side would be empty, all of them serve as both.  A batch
    without train rows adds no member.  Stores the models, the confusion matrix of each batch (k * k rows) and, last,
    the ledger with each member's log weight.
    """
    spark, rows = samples.sparkSession, by_batch(samples)
    sizes = stored(rows.groupBy("batch_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("role") == "train").alias("n_train"), F.count_if(F.col("role") == "test").alias("n_test")), "sizes")

    def fit(batch: int) -> tuple:
        part = uniform(salt("holdout", seed, 0, batch), F.col("row_id")) < F.lit(1.0 - holdout)
        train = rows.where((F.col("batch_id") == batch) & (F.col("role") == "train")).withColumn("_fit", part)
        n, n_fit = train.agg(F.count("*"), F.count_if("_fit")).first()
        fitted, held = (train, train) if n_fit in (0, n) else (train.where("_fit"), train.where("not _fit"))
        model = fit_forest(fitted, seed=seed + batch, k=k)
        n, right = predict(model, held, "p").agg(F.count("*"), F.count_if(F.col("p") == F.col("label"))).first()
        path = os.path.join(out_dir, "models", f"batch={batch}")
        model.write().overwrite().save(path)
        return batch, member_log_weight(right, n, batch), right, n, path, model

    batches = sorted(r["batch_id"] for r in sizes.where("n_train > 0").collect())
    with ThreadPoolExecutor(max_workers=threads) as pool:
        members = list(pool.map(fit, batches))
    test = rows.where(F.col("role") == "test").select(F.col("row_id").alias("_key"), F.col("batch_id").alias("window_start"), "x", "label")
    cached: list[DataFrame] = []
    scored = score_in_passes(test, [(i, m[0], m[1], m[-1]) for i, m in enumerate(members)], 0, cached, k)
    votes = stored(scored.groupBy(F.col("window_start").alias("batch_id"), "label", "prediction").agg(
        F.count("*").alias("n"), F.count_if(F.col("single") == F.col("label")).alias("single"), F.count("single").alias("voted")), "votes")
    for frame in cached:
        frame.unpersist()
    classes = lambda name: F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias(name)
    grid = sizes.where("n_test > 0").select("batch_id", classes("label")).select("*", classes("prediction"))
    grid.join(votes.select("batch_id", "label", "prediction", "n"), ["batch_id", "label", "prediction"], "left").fillna(0, ["n"]) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "confusion"))
    spark.createDataFrame([m[:-1] for m in members], "batch_id int, log_weight double, n_correct long, n_eval long, model_path string") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "ledger"))
    right = votes.groupBy("batch_id").agg(
        F.try_divide(F.sum("single"), F.sum("voted")).alias("single_accuracy"),
        (F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)) / F.sum("n")).alias("ensemble_accuracy"))
    return sizes.join(right, "batch_id", "left")
