"""Jobs over the named-column traffic table (ten statistics as text, then a label)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.functions.classes import BOT_FEATURES
from flowlearn.functions.numbers import lenient_double
from flowlearn.operators.sampling import replicate_rows as replicate
from flowlearn.session import work_dir
from flowlearn.sources import bot_flows as bf
from flowlearn.sources.tables import read_table


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bot_flows")


def read_header_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names and raw statistic texts in header order, with the label as given."""
    return bf.header_view(_flows(spark, data_dir))


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten statistics as doubles; label and provenance unchanged."""
    return bf.cast_features(_flows(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics packed into one array in header order; rows with a null statistic dropped."""
    return bf.assemble(bf.cast_features(_flows(spark, data_dir))).select("source_file", "line_no", "features", "label")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label codes by descending frequency, null labels skipped."""
    return bf.label_index(_flows(spark, data_dir).select("label"))


def typed_flows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cast statistics, label index and features (nulls kept); returns (rows, label index)."""
    flows = _flows(spark, data_dir)
    index = bf.label_index(flows.select("label")).persist()
    typed = bf.assemble(bf.cast_features(flows), drop_incomplete=False)
    rows = bf.with_label_index(typed, index).select(
        "source_file", "line_no", *BOT_FEATURES, "label", "label_index", "features")
    return rows, index


def ingest_bot_flows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed table of labelled rows, written with its label index and a report of unparsable statistics."""
    out_dir = out_dir or work_dir(spark, "bot-flows")
    rows, index = typed_flows(spark, data_dir)
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, "flows"))
    index.write.mode("overwrite").parquet(os.path.join(out_dir, "label_index"))
    raw = _flows(spark, data_dir)
    bad = [F.when(F.col(n).isNotNull() & lenient_double(F.col(n)).isNull(), F.lit(n)) for n in BOT_FEATURES]
    (raw.select("source_file", "line_no", F.filter(F.array(*bad), lambda v: v.isNotNull()).alias("unparsable"))
     .where(F.size("unparsable") > 0)
     .write.mode("overwrite").parquet(os.path.join(out_dir, "unparsable")))
    return spark.read.parquet(os.path.join(out_dir, "flows"))


def replicate_rows(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Every row n+1 times, tagged by copy number."""
    return replicate(_flows(spark, data_dir), n)
