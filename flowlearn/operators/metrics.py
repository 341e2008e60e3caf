"""Evaluation of the incremental ensembles from the vote log: learning curves,
confusion matrices, per-class metrics and weighting comparisons.

``ensemble_row_votes`` is the shared core.  For each trial and labelled test
row of batch b it aggregates, in one pass over the log, the class totals of the
trial's members with batch_id <= b under any number of weightings, and the
vote of the trial's own member for batch b.  Members come in as a small
registry (broadcast after a size check); the log joins the sample labels on
row_id, so grouping on (trial, row_id, ...) reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlearn.functions.classes import NUM_CLASSES
from flowlearn.functions.votes import class_total_aggs, positive_argmax
from flowlearn.sources.tables import bounded_broadcast


def ensemble_row_votes(votes: DataFrame, members: DataFrame, labels: DataFrame,
                       weightings: dict[str, Column], k: int = NUM_CLASSES,
                       registry_rows: int | None = None) -> DataFrame:
    """One row per (trial, row_id) of labelled test rows voted on by a trial member.

    ``members`` carries member_id, trial, batch_id and one weight column per
    weighting (name -> column over ``members``); ``registry_rows`` bounds its
    size (one row per registered member).  Output: trial, row_id,
    batch_id, label, has_own (the batch's member voted), own_prediction (-1 for
    a null vote) and ``{name}_prediction`` per weighting.
    """
    cols = [F.col("member_id"), F.col("trial"), F.col("batch_id").alias("m_batch")]
    cols += [expr.alias(f"w_{name}") for name, expr in weightings.items()]
    m = bounded_broadcast(members.select(*cols), rows=registry_rows)
    rows = labels.where((F.col("role") == "test") & F.col("label").isNotNull()).select("row_id", "batch_id", "label")
    j = votes.join(m, "member_id").join(rows, "row_id")
    in_ensemble = F.col("m_batch") <= F.col("batch_id")
    own = F.col("m_batch") == F.col("batch_id")
    aggs = [F.max(own.cast("int")).alias("has_own"),
            F.max(F.when(own, F.coalesce(F.col("prediction"), F.lit(-1)))).alias("own_prediction")]
    for name in weightings:
        aggs += class_total_aggs(F.col("prediction"), F.when(in_ensemble, F.col(f"w_{name}")), k, prefix=f"{name}_t")
    g = j.groupBy("trial", "row_id", "batch_id", "label").agg(*aggs)
    preds = [positive_argmax([F.col(f"{name}_t{c}") for c in range(k)]).alias(f"{name}_prediction")
             for name in weightings]
    return g.select(F.col("trial").cast("int"), "row_id", F.col("batch_id").cast("int"), "label",
                    (F.col("has_own") == 1).alias("has_own"), "own_prediction", *preds)


def member_aging(votes: DataFrame, members: DataFrame, labels: DataFrame, registry_rows: int | None = None) -> DataFrame:
    """Per member and later test batch: how its accuracy changes with the batch's age.

    One aggregate over the member's votes on labelled test rows of its own and
    later batches; ``age`` is the number of batches since the member was fitted.
    """
    m = bounded_broadcast(members.select("member_id", "trial", F.col("batch_id").alias("member_batch")),
                          rows=registry_rows)
    rows = labels.where((F.col("role") == "test") & F.col("label").isNotNull()).select("row_id", "batch_id", "label")
    return (votes.join(m, "member_id").join(rows, "row_id")
            .where(F.col("batch_id") >= F.col("member_batch"))
            .groupBy("trial", "member_id", "member_batch", "batch_id")
            .agg(F.count("*").alias("n"),
                 F.avg(F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)).cast("double")).alias("accuracy"))
            .select(F.col("trial").cast("int"), F.col("member_id").cast("int"), F.col("member_batch").cast("int"),
                    F.col("batch_id").cast("int"), (F.col("batch_id") - F.col("member_batch")).cast("int").alias("age"),
                    "n", "accuracy"))


def _share(hit: Column) -> Column:
    return F.avg(hit.cast("double"))


def learning_curve(row_votes: DataFrame, weighting: str = "weibull") -> DataFrame:
    """Per (trial, batch_id): the newest member's accuracy beside the ensemble's, on rows the member scored."""
    return (row_votes.where("has_own")
            .groupBy("trial", "batch_id")
            .agg(F.count("*").alias("n"),
                 _share(F.col("own_prediction") == F.col("label")).alias("single_accuracy"),
                 _share(F.col(f"{weighting}_prediction") == F.col("label")).alias("ensemble_accuracy"))
            .withColumn("ensemble_error", F.lit(1.0) - F.col("ensemble_accuracy")))


def weighting_comparison(row_votes: DataFrame, weightings: tuple[str, ...]) -> DataFrame:
    """Per (trial, batch_id): ensemble accuracy under each weighting, on the same rows and votes."""
    return (row_votes.where("has_own")
            .groupBy("trial", "batch_id")
            .agg(F.count("*").alias("n"),
                 *[_share(F.col(f"{w}_prediction") == F.col("label")).alias(f"{w}_accuracy") for w in weightings]))


def trial_mean(curve: DataFrame) -> DataFrame:
    """Per batch, the plain mean of the curves over trials (each trial counts once)."""
    return (curve.groupBy("batch_id")
            .agg(F.count("*").alias("n_trials"),
                 F.avg("single_accuracy").alias("single_accuracy"),
                 F.avg("ensemble_accuracy").alias("ensemble_accuracy"),
                 F.avg("ensemble_error").alias("ensemble_error")))


def _class_cells(k: int) -> Column:
    """The k*k (label, prediction) cells as one generated sequence."""
    return F.sequence(F.lit(0), F.lit(k * k - 1))


def confusion_matrix(predictions: DataFrame, keys: list[str], k: int = NUM_CLASSES,
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Dense k x k counts of (actual label, predicted class) per group of ``keys``, zeros included.

    Counts are one grouped aggregate over the predictions; the grid comes from
    exploding the k*k cells over the groups present in those (small) counts,
    whose exchange Spark reuses for both branches, so there is no cross join.
    """
    counts = (predictions.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
              .agg(F.count("*").alias("n")))
    grid = (counts.select(*keys).distinct()
            .select(*keys, F.explode(_class_cells(k)).alias("cell"))
            .select(*keys, F.floor(F.col("cell") / F.lit(k)).cast("int").alias("label"),
                    (F.col("cell") % F.lit(k)).cast("int").alias("prediction")))
    return (grid.join(counts, keys + ["label", "prediction"], "left")
            .select(*keys, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def per_class_metrics(predictions: DataFrame, keys: list[str], k: int = NUM_CLASSES,
                      label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall and F1 per class and group of ``keys``; every class appears.

    One aggregate gives 3k conditional counts per group; they are then unpacked
    into k rows by exploding an array of structs.
    """
    aggs = []
    for c in range(k):
        aggs += [F.count_if(F.col(label) == F.lit(c)).alias(f"s{c}"),
                 F.count_if(F.col(prediction) == F.lit(c)).alias(f"p{c}"),
                 F.count_if((F.col(label) == F.lit(c)) & (F.col(prediction) == F.lit(c))).alias(f"c{c}")]
    g = predictions.groupBy(*keys).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("class"), F.col(f"s{c}").alias("support"),
                               F.col(f"p{c}").alias("predicted"), F.col(f"c{c}").alias("correct"))
                      for c in range(k)])
    e = g.select(*keys, F.explode(cells).alias("m")).select(*keys, "m.*")
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    f1 = (F.when(precision.isNull() | recall.isNull(), F.lit(None).cast("double"))
          .when((precision + recall) == 0, F.lit(0.0))
          .otherwise(F.lit(2.0) * precision * recall / (precision + recall)))
    return e.select(*keys, F.col("class").cast("int"), "support", "predicted", "correct",
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def accuracy_of(predictions: DataFrame, keys: list[str], label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """Right and wrong counts and both rates per group of ``keys``."""
    return (predictions.groupBy(*keys)
            .agg(F.count("*").alias("n"),
                 F.count_if(F.col(prediction) == F.col(label)).alias("n_right"))
            .withColumn("n_wrong", F.col("n") - F.col("n_right"))
            .withColumn("accuracy", F.col("n_right") / F.col("n"))
            .withColumn("error", F.lit(1.0) - F.col("accuracy")))
