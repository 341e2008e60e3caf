"""Jobs over the sample table: feature and label preparation, sampling, set operations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.operators import drift, features, sampling, scoring, voting
from flowlearn.sources.tables import read_members, read_table, read_votes, sample_labels


def sanitize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and x with the identifier zeroed and every other statistic made absolute."""
    s = read_table(spark, data_dir, "flow_samples").select("row_id", "x")
    return features.sanitize_features(s)


def encode_labels(spark: SparkSession, data_dir: str, on_unknown: str = "skip") -> DataFrame:
    """row_id and class code; unknown names fail, default to 0 or drop the row (``on_unknown``)."""
    s = read_table(spark, data_dir, "flow_samples").select("row_id", "label_name")
    return features.encode_labels(s, on_unknown).select("row_id", "label")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch, role and class code (null code for unknown names)."""
    s = read_table(spark, data_dir, "flow_samples").select("batch_id", "role", "label_name")
    return features.class_counts(s)


def random_split(spark: SparkSession, data_dir: str, fractions=(0.7, 0.3), seed: int = 0) -> DataFrame:
    """Every row_id with its part, drawn from the row id and seed only."""
    s = read_table(spark, data_dir, "flow_samples").select("row_id")
    return sampling.random_split(s, fractions, seed)


def cumulative_batches(spark: SparkSession, data_dir: str, last_step: int = 9) -> DataFrame:
    """Labelled train rows expanded into growing steps: step i holds batches 0..i."""
    rows = sample_labels(spark, data_dir).where((F.col("role") == "train") & F.col("label").isNotNull())
    return sampling.cumulative_batches(rows, last_step).select(
        "step", "row_id", F.col("batch_id").cast("int"), "label")


def weighted_split(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = 0) -> DataFrame:
    """Exactly k rows drawn by weight from the boosting rows after one reweighting (k = 0.9 N by default)."""
    votes, labels = read_votes(spark, data_dir), sample_labels(spark, data_dir)
    rows = scoring.reweight_rows(votes, labels, read_members(spark, data_dir, "boosting")).persist()
    if k is None:
        k = math.floor(0.9 * rows.count() + 0.5)
    return sampling.weighted_split(rows.select("row_id", "w"), k, seed).select("row_id", "w", "selected")


def weighted_distinct_sample(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 0) -> DataFrame:
    """k distinct devices, each draw proportional to the device's row count, with draw numbers."""
    weights = (read_table(spark, data_dir, "flow_samples").groupBy("device_id")
               .agg(F.count("*").alias("weight")))
    return sampling.weighted_distinct_sample(weights, k, seed)


def mix_training_set(spark: SparkSession, data_dir: str, trust: float | None = None, seed: int = 0,
                     batch: int = 1) -> DataFrame:
    """Labelled train rows of a batch plus a trusted fraction of its teacher-labelled test rows."""
    votes, labels = read_votes(spark, data_dir), sample_labels(spark, data_dir)
    preds = voting.majority_vote(votes, read_members(spark, data_dir, "committee")).persist()
    if trust is None:
        w = voting.committee_weights(preds, labels).where(F.col("committee_id") == 0).select("weight").first()
        trust = float(w["weight"]) if w is not None and w["weight"] is not None else 0.0
    batch_rows = labels.where(F.col("batch_id") == F.lit(batch))
    labelled = batch_rows.where((F.col("role") == "train") & F.col("label").isNotNull()).select("row_id", "label")
    pseudo = (voting.pseudo_label(preds, batch_rows)
              .select("row_id", F.col("pseudo_label").alias("label")))
    return sampling.mix_training_set(labelled, pseudo, trust, seed).select("row_id", "label", "source")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and statistic, the greatest difference between its distribution and that of all earlier batches."""
    return drift.feature_drift(read_table(spark, data_dir, "flow_samples").select("batch_id", "x"))
