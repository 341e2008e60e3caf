"""Readers for the project tables and the shared derived views of them.

Tables are Parquet; every reader selects only the columns the caller needs, so
Catalyst prunes the scan (the wide ``x`` array is read only where features are
used).

* ``flow_samples``  - parsed captures: row_id, batch_id, role, device_id, captured_at, x, label_name
* ``members``       - registry of fitted classifiers (small, bounded by the number of models)
* ``member_votes``  - log of member predictions on flow_samples rows
* ``capture_lines``, ``bot_flows``, ``stream_records`` - raw text inputs
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.functions.classes import label_code

# Largest member registry we broadcast; beyond it the join shuffles like any other.
MAX_BROADCAST_MEMBERS = 200_000


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def labelled(samples: DataFrame) -> DataFrame:
    """Adds ``label``: the exact class code of label_name, null when the row is unlabelled."""
    return samples.withColumn("label", label_code(F.col("label_name")))


def sample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, batch_id, role, label for every sample (label null when unlabelled); x is not read."""
    s = read_table(spark, data_dir, "flow_samples").select("row_id", "batch_id", "role", "label_name")
    return labelled(s).drop("label_name")


def distinct_votes(votes: DataFrame) -> DataFrame:
    """One vote per (row_id, member_id): logged copies count once.

    The de-duplication is an aggregate with a map-side partial step, so copies
    collapse inside each task before anything is shuffled; even a vote copied
    millions of times reaches the exchange at most once per task.
    """
    return votes.select("row_id", "member_id", "prediction").dropDuplicates(["row_id", "member_id"])


def read_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_votes(read_table(spark, data_dir, "member_votes"))


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_MEMBERS, rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    ``rows`` is a known upper bound on the frame's size, e.g. the size of the
    member registry for a frame with one row per member; without it the frame
    is counted.  Beyond the bound the frame is returned as is, and Spark plans
    a shuffle join (or adaptive execution converts it when it proves small).
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def read_members(spark: SparkSession, data_dir: str, run_kind: str | None = None) -> DataFrame:
    m = read_table(spark, data_dir, "members")
    if run_kind is not None:
        m = m.where(F.col("run_kind") == run_kind)
    return m
