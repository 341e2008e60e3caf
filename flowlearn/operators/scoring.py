"""Member scores and weights computed from the vote log.

Every function takes the de-duplicated vote log (``row_id, member_id,
prediction``), the sample labels (``row_id, batch_id, role, label``) and, where
needed, the member registry.  A null prediction is always a wrong vote.  The
registry is tiny next to the log, so it is joined by broadcast after a size
check; the log joins the samples on ``row_id`` with a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlearn.functions import weights as W
from flowlearn.functions.classes import NUM_CLASSES
from flowlearn.sources.tables import bounded_broadcast


def vote_outcomes(votes: DataFrame, labels: DataFrame) -> DataFrame:
    """Votes on labelled rows with ``correct`` (a null prediction is wrong)."""
    lab = labels.where(F.col("label").isNotNull()).select("row_id", "batch_id", "role", "label")
    return (votes.join(lab, "row_id")
            .withColumn("correct", F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))))


def accuracy(votes: DataFrame, labels: DataFrame) -> DataFrame:
    """Per member, right and wrong votes over every labelled row it scored, with both rates."""
    return (vote_outcomes(votes, labels)
            .groupBy("member_id")
            .agg(F.count_if("correct").alias("n_right"), F.count_if(~F.col("correct")).alias("n_wrong"))
            .withColumn("accuracy", F.col("n_right") / (F.col("n_right") + F.col("n_wrong")))
            .withColumn("error", F.lit(1.0) - F.col("accuracy"))
            .select(F.col("member_id").cast("int"), "n_right", "n_wrong", "accuracy", "error"))


def member_scores(votes: DataFrame, labels: DataFrame) -> DataFrame:
    """Per member, correct votes among its evaluation rows: the labelled train rows it voted on."""
    return (vote_outcomes(votes, labels)
            .where(F.col("role") == "train")
            .groupBy("member_id")
            .agg(F.count_if("correct").alias("n_correct"), F.count("*").alias("n_eval"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_eval"))
            .select(F.col("member_id").cast("int"), "n_correct", "n_eval", "accuracy"))


def admit_members(scores: DataFrame, k: int = NUM_CLASSES) -> DataFrame:
    """Admits a member whose correct count reaches chance level, floor(n_eval / k)."""
    return scores.select(
        "member_id", "n_correct", "n_eval",
        (F.col("n_correct") >= F.floor(F.col("n_eval") / F.lit(k))).alias("admitted"))


def _with_members(scores: DataFrame, members: DataFrame) -> DataFrame:
    m = bounded_broadcast(members.select("member_id", "trial", "batch_id"))
    return scores.join(m, "member_id")


def weibull_weights(scores: DataFrame, incremental_members: DataFrame) -> DataFrame:
    """Weibull density of each member's accuracy times 1.04 ** batch_id."""
    return (_with_members(scores, incremental_members)
            .select("member_id", "trial", "batch_id", "accuracy",
                    W.weibull_weight(F.col("accuracy"), F.col("batch_id")).alias("weight")))


def log_error_weights(scores: DataFrame, incremental_members: DataFrame) -> DataFrame:
    """log10(max(errors, 1)) per member: worse members weigh more, a perfect one weighs 0."""
    n_err = (F.col("n_eval") - F.col("n_correct")).alias("n_errors")
    return (_with_members(scores, incremental_members)
            .select("member_id", "trial", "batch_id", n_err)
            .withColumn("weight", W.log_error_weight(F.col("n_errors"))))


def boosting_rows(votes: DataFrame, labels: DataFrame, boosting_members: DataFrame) -> DataFrame:
    """Labelled rows voted on by any boosting member: row_id, label."""
    ids = bounded_broadcast(boosting_members.select("member_id"))
    voted = votes.join(ids, "member_id").select("row_id").distinct()
    lab = labels.where(F.col("label").isNotNull()).select("row_id", "label")
    return voted.join(lab, "row_id")


def boosting_member_errors(votes: DataFrame, labels: DataFrame, boosting_members: DataFrame) -> DataFrame:
    """Per boosting member, epsilon at equal row weights 1/N: member_id, position, epsilon (clamped).

    A missing or null vote on a boosting row is a wrong vote, so epsilon is
    1 - (correct votes / N).
    """
    rows = boosting_rows(votes, labels, boosting_members)
    n = rows.count()
    members = bounded_broadcast(boosting_members.select("member_id", "position"))
    right = (votes.join(members.select("member_id"), "member_id")
             .join(rows, "row_id")
             .where(F.col("prediction") == F.col("label"))
             .groupBy("member_id").agg(F.count("*").alias("n_correct")))
    eps = F.lit(1.0) - F.coalesce(F.col("n_correct"), F.lit(0)) / F.lit(float(max(n, 1)))
    if n == 0:
        eps = F.lit(1.0)
    return (members.join(right, "member_id", "left")
            .select(F.col("member_id").cast("int"), F.col("position").cast("int"),
                    W.clamp_error(eps).alias("epsilon")))


def boosting_weights(member_errors: DataFrame) -> DataFrame:
    beta = W.beta_ratio(F.col("epsilon"))
    return member_errors.select("member_id", "position", "epsilon", beta.alias("beta"),
                                W.vote_weight(beta).alias("vote_weight"))


def beta_variants(member_errors: DataFrame) -> DataFrame:
    e = F.col("epsilon")
    return member_errors.select(
        "member_id", "epsilon",
        W.beta_ratio(e).alias("beta_ratio"),
        W.beta_weibull_density(e).alias("beta_weibull_density"),
        W.beta_weibull_cdf(e).alias("beta_weibull_cdf"),
        F.sqrt(e).alias("beta_sqrt"),
        F.pow(e, F.lit(2.0)).alias("beta_square"))


def reweight_rows(votes: DataFrame, labels: DataFrame, boosting_members: DataFrame,
                  normalize: bool = True) -> DataFrame:
    """One boosting reweighting by the first-round ensemble (the member at position 0).

    Rows start at 1/N; rows the ensemble gets right are multiplied by
    B = E / (1 - E), E being the (clamped) weighted error; then, by default, the
    weights are normalised to sum to one.  The normaliser follows from the two
    counts, so the whole step is one aggregate plus one projection.
    """
    rows = boosting_rows(votes, labels, boosting_members)
    first = bounded_broadcast(boosting_members.where(F.col("position") == F.lit(0)).select("member_id"))
    v0 = votes.join(first, "member_id").select("row_id", "prediction")
    scored = (rows.join(v0, "row_id", "left")
              .groupBy("row_id", "label")
              .agg(F.max(F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)).cast("int")).alias("c"))
              .select("row_id", (F.col("c") == 1).alias("correct")))
    stats = scored.agg(F.count("*").alias("n"), F.count_if("correct").alias("n_right")).first()
    n, n_right = int(stats["n"]), int(stats["n_right"] or 0)
    if n == 0:
        return scored.withColumn("w", F.lit(None).cast("double"))
    e = min(max((n - n_right) / n, W.ERROR_FLOOR), W.ERROR_CEIL)
    b = e / (1.0 - e)
    norm = (n_right * b + (n - n_right)) / n if normalize else 1.0
    w = F.when(F.col("correct"), F.lit(b / n)).otherwise(F.lit(1.0 / n)) / F.lit(norm)
    return scored.select("row_id", "correct", w.alias("w"))
