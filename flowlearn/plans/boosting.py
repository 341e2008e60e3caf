"""Learn++-style boosting: rounds of weighted resampling, fitting, weighing and reweighting.

Row weights are a column on their own rows, and the ensemble's running class
totals are carried as columns too, so a round never rescores earlier trees.
Each round is two small aggregates (the member's weighted error, then the
ensemble's) and one projection; the row state is checkpointed each round to a
reliable checkpoint, keeping the plan flat over 30 rounds.

Per round t with row weights w (summing to 1 on training rows):

* epsilon = weight share of rows the new tree gets wrong, clamped to
  [1e-10, 1 - 1e-10]; beta = epsilon / (1 - epsilon); vote weight ln(1/beta)
* the ensemble predicts the greatest vote-weight total among voted classes,
  even if negative (ties to the lowest code)
* E = weight share the ensemble gets wrong; B = clamp(E) / (1 - clamp(E));
  weights of rows it gets right are multiplied by B, then renormalised
* the loop stops after the first round in which the ensemble is right on
  every training row.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.functions.classes import NUM_CLASSES
from flowlearn.functions.votes import ROUND_DIGITS, signed_argmax
from flowlearn.functions.weights import ERROR_CEIL, ERROR_FLOOR
from flowlearn.operators.learners import fit_tree, predict
from flowlearn.operators.sampling import weighted_split
from flowlearn.session import checkpoint_root
from flowlearn.sources.tables import bounded_broadcast

TOTALS = [f"t{c}" for c in range(NUM_CLASSES)]


def _clamp(e: float) -> float:
    return min(max(e, ERROR_FLOOR), ERROR_CEIL)


def init_state(rows: DataFrame, is_train: Column) -> DataFrame:
    """Adds is_train, w = 1/N on training rows (N counted once), and empty class totals."""
    rows = rows.withColumn("is_train", is_train)
    n = rows.where("is_train").count()
    w = F.when(F.col("is_train"), F.lit(1.0 / max(n, 1)))
    return rows.withColumn("w", w).select("*", *[F.lit(None).cast("double").alias(t) for t in TOTALS])


def boosting_round(state: DataFrame, pred: Column, normalize: bool = True) -> tuple[DataFrame, dict]:
    """One round given the new member's prediction column; returns (new state, round statistics)."""
    s = state.withColumn("_p", pred)
    wrong = F.coalesce(F.col("_p") != F.col("label"), F.lit(True))
    tr = F.col("is_train")
    a = s.agg(F.sum(F.when(tr & wrong, F.col("w")).otherwise(0.0)).alias("ew"),
              F.sum(F.when(tr, F.col("w")).otherwise(0.0)).alias("sw"),
              F.count_if(tr).alias("n"), F.count_if(tr & ~wrong).alias("right")).first()
    eps = _clamp((a["ew"] or 0.0) / a["sw"]) if a["sw"] else ERROR_CEIL
    beta = eps / (1.0 - eps)
    alpha = math.log(1.0 / beta)
    updated = [F.when(F.col("_p") == F.lit(c), F.coalesce(F.col(t), F.lit(0.0)) + F.lit(alpha)).otherwise(F.col(t))
               .alias(t) for c, t in enumerate(TOTALS)]
    keep = [c for c in s.columns if c not in TOTALS and c != "_p"]
    s = s.select(*keep, *updated)
    ens = signed_argmax([F.round(F.col(t), ROUND_DIGITS) for t in TOTALS])
    s = s.withColumn("_e", ens)
    right = F.col("_e") == F.col("label")
    b = s.agg(F.sum(F.when(tr & ~right, F.col("w")).otherwise(0.0)).alias("ew"),
              F.count_if(tr & right).alias("right"),
              F.count_if(~tr).alias("n_test"), F.count_if(~tr & right).alias("test_right")).first()
    e_raw = (b["ew"] or 0.0) / a["sw"] if a["sw"] else 1.0
    e = _clamp(e_raw)
    big_b = e / (1.0 - e)
    norm = ((a["sw"] - (b["ew"] or 0.0)) * big_b + (b["ew"] or 0.0)) if normalize else 1.0
    new_w = F.when(tr & right, F.col("w") * F.lit(big_b)).otherwise(F.col("w")) / F.lit(norm)
    s = s.withColumn("w", F.when(tr, new_w)).drop("_e")
    stats = {"epsilon": eps, "beta": beta, "vote_weight": alpha, "ensemble_error": e_raw,
             "member_accuracy": a["right"] / a["n"] if a["n"] else None,
             "ensemble_accuracy": b["right"] / a["n"] if a["n"] else None,
             "test_accuracy": b["test_right"] / b["n_test"] if b["n_test"] else None}
    return s, stats


def boosted_ensemble(spark: SparkSession, train: DataFrame, test: DataFrame, out_dir: str, rounds: int = 30,
                     sample_share: float = 0.9, depth: int = 3, bins: int = 32, seed: int = 0,
                     normalize: bool = True) -> DataFrame:
    """Boosts shallow trees over ``train`` (row_id, x, label) and scores ``test`` after every round.

    Trees and their vote weights are stored under ``out_dir``; the result has one
    row per round: round, epsilon, vote_weight, ensemble_error, test_accuracy.
    With ``normalize`` false the weights are not renormalised after a round, so
    epsilon and E are shares of a shrinking total rather than of one.
    """
    checkpoint_root(spark)
    rows = (train.select("row_id", "x", "label").withColumn("_train", F.lit(True))
            .unionByName(test.select("row_id", "x", "label").withColumn("_train", F.lit(False))))
    state = init_state(rows, F.col("_train")).drop("_train").checkpoint()
    n = state.where("is_train").count()
    k = math.floor(sample_share * n + 0.5)
    out = []
    for r in range(rounds):
        # the draw flags the state's own training rows, so no join back is needed
        fit_rows = weighted_split(state.where("is_train"), k, seed=seed * 1000 + r).where("selected")
        tree = fit_tree(fit_rows, depth=depth, bins=bins, impurity="gini", seed=seed * 1000 + r)
        tree.write().overwrite().save(os.path.join(out_dir, "trees", f"round={r}"))
        scored = predict(tree, state, "_tree")
        state, st = boosting_round(scored, F.col("_tree"), normalize)
        state = state.drop("_tree").checkpoint()
        out.append((r, st["epsilon"], st["vote_weight"], st["ensemble_error"], st["test_accuracy"]))
        if st["ensemble_error"] == 0.0:
            break
    result = spark.createDataFrame(out, "round int, epsilon double, vote_weight double, ensemble_error double, "
                                        "test_accuracy double")
    result.write.mode("overwrite").parquet(os.path.join(out_dir, "rounds"))
    return spark.read.parquet(os.path.join(out_dir, "rounds"))


def replay(spark: SparkSession, rows: DataFrame, member_votes: DataFrame, members: DataFrame) -> DataFrame:
    """Replays the rounds over logged votes of the boosting members, in position order.

    ``rows`` are the boosting rows (row_id, label); ``member_votes`` the votes
    (row_id, member_id, prediction); ``members`` (member_id, position).  Each
    row's votes are gathered once into a position -> prediction map (bounded by
    the number of members), so rounds need no further joins.  Because every
    member's votes are known in advance, one aggregate per round yields both
    the ensemble's error and the next member's weighted error (split by whether
    the ensemble was right, then rescaled by the reweighting), so the rows are
    read once per round.
    """
    checkpoint_root(spark)
    order = [(int(r["position"]), int(r["member_id"])) for r in
             members.select("position", "member_id").orderBy("position", "member_id").collect()]
    pos = bounded_broadcast(members.select("member_id", "position"))
    votes = (member_votes.join(pos, "member_id")
             .groupBy("row_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("position", "prediction"))).alias("pv")))
    state = init_state(rows.join(votes, "row_id", "left"), F.lit(True)).checkpoint()
    out = []
    if not order:
        return spark.createDataFrame(out, REPLAY_SCHEMA)

    def wrong(position: int):
        return F.coalesce(F.try_element_at(F.col("pv"), F.lit(position)) != F.col("label"), F.lit(True))

    first = state.agg(F.sum(F.when(wrong(order[0][0]), F.col("w")).otherwise(0.0)).alias("ew"),
                      F.sum("w").alias("sw")).first()
    eps = _clamp((first["ew"] or 0.0) / first["sw"]) if first["sw"] else ERROR_CEIL
    for r, (position, member_id) in enumerate(order):
        beta = eps / (1.0 - eps)
        alpha = math.log(1.0 / beta)
        pred = F.try_element_at(F.col("pv"), F.lit(position))
        updated = [F.when(pred == F.lit(c), F.coalesce(F.col(t), F.lit(0.0)) + F.lit(alpha)).otherwise(F.col(t))
                   .alias(t) for c, t in enumerate(TOTALS)]
        s = state.select(*[c for c in state.columns if c not in TOTALS], *updated)
        s = s.withColumn("_right", signed_argmax([F.round(F.col(t), ROUND_DIGITS) for t in TOTALS]) == F.col("label"))
        right = F.col("_right")
        nxt = wrong(order[r + 1][0]) if r + 1 < len(order) else F.lit(False)
        a = s.agg(F.sum("w").alias("sw"),
                  F.sum(F.when(~right, F.col("w")).otherwise(0.0)).alias("ew"),
                  F.count("*").alias("n"), F.count_if(right).alias("ens_right"),
                  F.count_if(F.coalesce(pred == F.col("label"), F.lit(False))).alias("member_right"),
                  F.sum(F.when(right & nxt, F.col("w")).otherwise(0.0)).alias("next_right"),
                  F.sum(F.when(~right & nxt, F.col("w")).otherwise(0.0)).alias("next_wrong")).first()
        sw, ew = a["sw"] or 0.0, a["ew"] or 0.0
        e_raw = ew / sw if sw else 1.0
        e = _clamp(e_raw)
        big_b = e / (1.0 - e)
        norm = (sw - ew) * big_b + ew
        out.append((r, member_id, eps, beta, alpha, e_raw, a["member_right"] / a["n"] if a["n"] else None,
                    a["ens_right"] / a["n"] if a["n"] else None))
        if e_raw == 0.0:
            break
        eps = _clamp(((a["next_right"] or 0.0) * big_b + (a["next_wrong"] or 0.0)) / norm) if norm else ERROR_CEIL
        state = (s.withColumn("w", F.when(right, F.col("w") * F.lit(big_b)).otherwise(F.col("w")) / F.lit(norm))
                 .drop("_right").checkpoint())
    return spark.createDataFrame(out, REPLAY_SCHEMA)


REPLAY_SCHEMA = ("round int, member_id int, epsilon double, beta double, vote_weight double, "
                 "ensemble_error double, member_accuracy double, ensemble_accuracy double")
