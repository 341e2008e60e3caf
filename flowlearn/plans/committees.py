"""Self-training committees of decision stumps.

1. Committee 0: one stump (gini, depth 1, 6 bins) fitted on a random half of
   the labelled rows and scored on all of them; it is admitted when its
   correct count reaches chance, floor(n / 6).  It is the teacher, never
   updated.
2. For each test batch (committees 1..7): the teacher labels the batch's test
   rows; the mix is every labelled row plus each pseudo-labelled row with
   probability ``trust`` (default: the teacher's accuracy); a number of
   attempts each fit a stump on a random half of the mix and are admitted
   when correct on at least floor(mix size / 6) rows of the mix.
3. A committee's weight is the accuracy on the labelled rows of its members'
   plurality vote (ties to the lowest code; no votes gives class 0).

Attempts of one committee are independent, so they are submitted as
concurrent Spark jobs from a small thread pool; each is a fit plus one count.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.functions.classes import NUM_CLASSES
from flowlearn.functions.hashing import salt, uniform
from flowlearn.functions.votes import class_totals_from_columns, count_argmax
from flowlearn.operators.learners import fit_tree, predict, predict_many
from flowlearn.operators.ledger import upsert_by_key


def _stump(rows: DataFrame, seed: int):
    return fit_tree(rows, depth=1, bins=6, impurity="gini", seed=seed)


def _correct(model, rows: DataFrame) -> tuple[int, int]:
    s = predict(model, rows, "_p").agg(F.count("*").alias("n"),
                                       F.count_if(F.col("_p") == F.col("label")).alias("c")).first()
    return int(s["c"] or 0), int(s["n"])


def plurality_accuracy(models: list, labelled: DataFrame) -> float | None:
    """Accuracy on ``labelled`` of the members' plurality vote (class 0 when there are no members)."""
    scored = predict_many(models, labelled, [f"p{j}" for j in range(len(models))])
    if models:
        counts = class_totals_from_columns([f"p{j}" for j in range(len(models))], [1.0] * len(models))
        scored = scored.select("label", *[c.alias(f"c{i}") for i, c in enumerate(counts)])
        pred = count_argmax([F.col(f"c{i}") for i in range(len(counts))])
    else:
        pred = F.lit(0)
    s = scored.agg(F.count("*").alias("n"), F.count_if(pred == F.col("label")).alias("c")).first()
    return (s["c"] or 0) / s["n"] if s["n"] else None


def self_training(spark: SparkSession, labelled: DataFrame, test_batches: list[tuple[int, DataFrame]],
                  out_dir: str, attempts: int = 30, trust: float | None = None, seed: int = 0,
                  threads: int = 8) -> DataFrame:
    """Grows the committees; stores admitted stumps and the committee ledger under ``out_dir``.

    ``labelled``: rows (row_id, x, label); ``test_batches``: (batch_id, rows with
    row_id and x).  Returns committee_id, n_members, weight.
    """
    labelled = labelled.select("row_id", "x", "label").persist()
    half0 = uniform(salt("half", seed, 0, 0), F.col("row_id")) < F.lit(0.5)
    teacher = _stump(labelled.where(half0), seed)
    c0, n0 = _correct(teacher, labelled)
    admitted = {0: [teacher] if n0 and c0 >= n0 // NUM_CLASSES else []}
    teacher.write().overwrite().save(os.path.join(out_dir, "stumps", "committee=0", "attempt=0"))
    if trust is None:
        trust = c0 / n0 if n0 else 0.0

    for cid, (batch_id, test_rows) in enumerate(test_batches, start=1):
        pseudo = predict(teacher, test_rows.select("row_id", "x"), "label")
        take = uniform(salt("mix", seed, cid), F.col("row_id")) < F.lit(float(trust))
        mix = labelled.unionByName(pseudo.where(take).select("row_id", "x", "label")).persist()
        n_mix = mix.count()

        def attempt(a: int, mix=mix, cid=cid, n_mix=n_mix):
            half = uniform(salt("half", seed, cid, a), F.col("row_id")) < F.lit(0.5)
            rows = mix.where(half)
            if rows.isEmpty():
                return None
            model = _stump(rows, seed + 1000 * cid + a)
            correct, _ = _correct(model, mix)
            if correct >= n_mix // NUM_CLASSES:
                model.write().overwrite().save(os.path.join(out_dir, "stumps", f"committee={cid}", f"attempt={a}"))
                return model
            return None

        with ThreadPoolExecutor(max_workers=threads) as pool:
            found = list(pool.map(attempt, range(attempts)))
        admitted[cid] = [m for m in found if m is not None]
        mix.unpersist()

    ledger = [(cid, len(models), plurality_accuracy(models, labelled)) for cid, models in sorted(admitted.items())]
    labelled.unpersist()
    table = spark.createDataFrame(ledger, "committee_id int, n_members int, weight double")
    return upsert_by_key(spark, table, os.path.join(out_dir, "committees"), "committee_id")

