"""Streaming jobs over the record topics (a folder of record files standing in for the broker)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.session import work_dir
from flowlearn.sources.tables import read_table, table_path
from flowlearn.streaming import consumers as C
from flowlearn.streaming import records as R


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.record_stream(spark, R.file_glob(table_path(data_dir, "stream_records")))


def publish_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    kafka_servers: str | None = None) -> DataFrame:
    """Every sample row as a keyed headerless CSV record on the train or test topic."""
    out_dir = out_dir or work_dir(spark, "published")
    samples = read_table(spark, data_dir, "flow_samples").select("row_id", "role", "x", "label_name")
    recs = R.to_records(samples)
    R.publish(recs, os.path.join(out_dir, "records"), kafka_servers)
    if kafka_servers:
        return recs
    return spark.read.parquet(os.path.join(out_dir, "records")).select("topic", "key", "value")


def stream_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct decodable records of both topics as typed samples; the rest quarantined."""
    out_dir = out_dir or work_dir(spark, "stream-records")
    R.run_stream(_stream(spark, data_dir), out_dir, C.records_handler(out_dir))
    t = spark.read.parquet(os.path.join(out_dir, "records"))
    return t.select("topic", "partition", "offset", "key_id", "role", "x", "label", "ts")


def stream_batch_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct records per topic and epoch-aligned 10-second interval of their own timestamps."""
    out_dir = out_dir or work_dir(spark, "stream-counts")
    R.run_stream(_stream(spark, data_dir), out_dir, C.counts_handler(out_dir), lateness=R.LATENESS)
    return C.final_counts(spark, out_dir)


def stream_predict(spark: SparkSession, data_dir: str, coefficients: list[float] | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Test records scored by a binary linear logistic model (all-zero coefficients by default)."""
    out_dir = out_dir or work_dir(spark, "stream-predict")
    w = coefficients if coefficients is not None else [0.0] * 115
    R.run_stream(_stream(spark, data_dir), out_dir, C.predict_handler(out_dir, w))
    t = spark.read.parquet(os.path.join(out_dir, "predictions"))
    return t.select(*R.RECORD_KEY, "margin", "prediction", "target")


def stream_logistic_sgd(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients of a binary logistic model after the gradient steps of each 10-second train window."""
    out_dir = out_dir or work_dir(spark, "stream-sgd")
    R.run_stream(_stream(spark, data_dir), out_dir, C.sgd_handler(out_dir), lateness=R.LATENESS)
    t = spark.read.parquet(os.path.join(out_dir, "coefficients"))
    return t.select("window_start", "n", "prequential_accuracy", "coefficients")


def stream_incremental_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                seed: int = 0) -> DataFrame:
    """One weighted forest per 10-second train window; each window's test records scored by all members so far."""
    out_dir = out_dir or work_dir(spark, "stream-ensemble")
    R.run_stream(_stream(spark, data_dir), out_dir, C.ensemble_handler(out_dir, seed=seed), lateness=R.LATENESS)
    t = spark.read.parquet(os.path.join(out_dir, "accuracy"))
    return t.select("window_start", "n_test", F.col("n_members").cast("int"), "ensemble_accuracy")


def stream_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct records that do not decode, with the first failing check as the reason."""
    out_dir = out_dir or work_dir(spark, "stream-records")
    R.run_stream(_stream(spark, data_dir), out_dir, C.records_handler(out_dir))
    t = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    return t.select(*R.RECORD_KEY, "key", "value", "ts", "reason")
