"""Feature and label preparation on sample tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlearn.functions.classes import CLASS_NAMES, class_name, label_code

UNKNOWN_POLICIES = ("error", "default", "skip")


def sanitize(x: Column) -> Column:
    """Element 0 (a flow counter, an identifier) becomes 0.0, every other element its absolute value.

    Width is kept; null stays null and NaN stays NaN; -0.0 becomes 0.0.  The
    result is idempotent and never negative.
    """
    return F.transform(x, lambda v, i: F.when(i == 0, F.lit(0.0)).otherwise(F.abs(v) + F.lit(0.0)))


def sanitize_features(samples: DataFrame, col: str = "x") -> DataFrame:
    return samples.withColumn(col, sanitize(F.col(col)))


def encode_labels(samples: DataFrame, on_unknown: str = "error", name_col: str = "label_name",
                  default_class: int = 0) -> DataFrame:
    """Adds ``label``, the exact class code of ``name_col``.

    on_unknown: ``error`` fails the job at the first unknown or null name,
    ``default`` gives ``default_class``, ``skip`` drops the row.
    """
    if on_unknown not in UNKNOWN_POLICIES:
        raise ValueError(f"on_unknown must be one of {UNKNOWN_POLICIES}")
    code = label_code(F.col(name_col))
    if on_unknown == "error":
        bad = F.concat(F.lit("unknown class name: "), F.coalesce(F.col(name_col), F.lit("<null>")))
        return samples.withColumn("label", F.coalesce(code, F.raise_error(bad).cast("int")))
    if on_unknown == "default":
        return samples.withColumn("label", F.coalesce(code, F.lit(default_class)))
    return samples.withColumn("label", code).where(F.col("label").isNotNull())


def decode_labels(predictions: DataFrame, code_col: str = "prediction", out_col: str = "label_name",
                  names: tuple[str, ...] = CLASS_NAMES) -> DataFrame:
    """Adds the class name of each predicted code; null for a null or out-of-range code."""
    return predictions.withColumn(out_col, class_name(F.col(code_col), names))


def class_counts(samples: DataFrame) -> DataFrame:
    """Rows per (batch_id, role, label code), unknown names counted under a null label."""
    return (samples.select("batch_id", "role", label_code(F.col("label_name")).alias("label"))
            .groupBy("batch_id", "role", "label").agg(F.count("*").alias("n")))


def select_predictions(votes: DataFrame, labels: DataFrame, member_id: int, only_matches: bool = True,
                       n: int | None = None) -> DataFrame:
    """One member's votes beside the true labels of labelled rows.

    ``only_matches`` keeps correct votes only (a null vote never matches); ``n``
    keeps the n smallest row ids, a bounded top-k (TakeOrderedAndProject).
    """
    lab = labels.where(F.col("label").isNotNull()).select("row_id", "label")
    out = (votes.where(F.col("member_id") == F.lit(member_id))
           .join(lab, "row_id")
           .select("row_id", "prediction", "label"))
    if only_matches:
        out = out.where(F.col("prediction") == F.col("label"))
    if n is not None:
        out = out.orderBy("row_id").limit(int(n))
    return out
