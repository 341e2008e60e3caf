"""The named-column traffic CSV: ten statistics in header order, then a label.

Rows arrive as text columns (``source_file, line_no``, the ten statistics,
``label``).  Statistics become doubles by the lenient number grammar; labels
stay exactly as given (case, blanks, carriage returns and zero-width
characters make different labels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlearn.functions.classes import BOT_FEATURES
from flowlearn.functions.numbers import lenient_double
from flowlearn.sources.tables import bounded_broadcast

# Largest label vocabulary we broadcast onto the rows.
MAX_LABELS = 100_000


def read_header_csv(spark: SparkSession, path: str, label: str = "label") -> DataFrame:
    """Reads CSV files with a header: every column but ``label`` is a feature, kept as text."""
    return (spark.read.option("header", "true").option("inferSchema", "false").csv(path)
            .withColumn("source_file", F.col("_metadata.file_path")))


def header_view(flows: DataFrame, feature_names=BOT_FEATURES) -> DataFrame:
    """source_file, line_no, the feature names, the raw statistic texts in header order, label."""
    return flows.select(
        "source_file", "line_no",
        F.array(*[F.lit(n) for n in feature_names]).alias("feature_names"),
        F.array(*[F.col(n) for n in feature_names]).alias("raw_features"),
        "label")


def cast_features(flows: DataFrame, feature_names=BOT_FEATURES) -> DataFrame:
    """Each statistic to double (null for anything that is not a number); everything else unchanged."""
    return flows.select("source_file", "line_no",
                        *[lenient_double(F.col(n)).alias(n) for n in feature_names], "label")


def assemble(typed: DataFrame, feature_names=BOT_FEATURES, drop_incomplete: bool = True) -> DataFrame:
    """Adds ``features``, the statistics in header order; optionally drops rows with a null statistic."""
    out = typed.withColumn("features", F.array(*[F.col(n) for n in feature_names]))
    if drop_incomplete:
        out = out.where(~F.exists("features", lambda v: v.isNull()))
    return out


def label_index(flows: DataFrame, label: str = "label") -> DataFrame:
    """Codes by descending frequency from 0.0, ties by code-point order; null labels skipped.

    The count is a grouped aggregate; the ranking runs over the distinct labels
    only, a vocabulary far smaller than the rows.
    """
    counts = flows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(label))  # strings compare by code point
    return (counts.withColumn("code", (F.row_number().over(order) - 1).cast("double"))
            .select(label, "n", "code"))


def with_label_index(flows: DataFrame, index: DataFrame, label: str = "label",
                     out: str = "label_index") -> DataFrame:
    """Attaches each row's label code; rows with a null label are dropped."""
    idx = bounded_broadcast(index.select(label, F.col("code").alias(out)), MAX_LABELS)
    return flows.join(idx, label, "inner")
