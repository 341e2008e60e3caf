"""Landing raw lines as tables: gap-free numbering, idempotent ingestion, quarantine.

``gap_free_index`` numbers rows 0..n-1 in a sort order without an
unpartitioned window: rows are range-partitioned on the order and sorted in
each partition, the result is checkpointed (fixing partition contents), then a
small aggregate counts rows per partition and each row's index is its
partition's offset plus its position in the partition.

A load lands the rows of new files.  Its rows, its rejected rows and the list of its files are all written under
the load's id, and count only once ``commit_load`` has written that id, in one small file, as the last step.  A load
that stopped halfway is never read, so a rerun lands its files again without copies.  A rerun over files that did
land leaves the tables unchanged, and new files append without rewriting earlier batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.operators.ledger import read_keyed
from flowlearn.session import checkpoint_root, has_data

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def gap_free_index(df: DataFrame, order: list[str], idx: str = "idx", partitions: int | None = None) -> DataFrame:
    """Adds ``idx``, the 0-based position of each row in ``order``, without gaps across the whole input."""
    checkpoint_root(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count("*").alias("n")).collect())
    offsets, acc = [], 0
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(acc)]
        acc += n
    offset = F.element_at(F.create_map(*offsets), F.col("_pid")) if offsets else F.lit(0)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _POSITION_BITS)
    return ranged.withColumn(idx, (offset + position).cast("bigint")).drop("_pid", "_mid")


def new_load() -> str:
    return f"load-{uuid.uuid4().hex}"  # the prefix keeps Spark from reading the folder's name as a number


def loads_path(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_loads"


def manifest_path(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_files"


def append_load(df: DataFrame, path: str, load: str, partition_by: list[str] | None = None) -> None:
    """Adds rows of a load to the table at ``path``; they count once the load is committed."""
    df.withColumn("load", F.lit(load)).write.mode("append").partitionBy(*(partition_by or []), "load").parquet(path)


def commit_load(spark: SparkSession, table_dir: str, load: str) -> None:
    spark.range(1).coalesce(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("committed_at")) \
        .write.mode("append").parquet(loads_path(table_dir))


def committed(spark: SparkSession, path: str, table_dir: str, schema: str) -> DataFrame:
    """The rows at ``path`` whose load into ``table_dir`` was committed; ``schema`` names and types the columns."""
    loads = read_keyed(spark, loads_path(table_dir), ["load"])
    if loads is None or not has_data(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, load string").parquet(path)
    return rows.join(loads, "load", "left_semi").drop("load")


def new_files(lines: DataFrame, table_dir: str) -> DataFrame:
    """Rows of the files that haven't landed in ``table_dir``."""
    done = committed(lines.sparkSession, manifest_path(table_dir), table_dir, "file_path string")
    return lines.join(done, "file_path", "left_anti")


def finish_load(lines: DataFrame, table_dir: str, load: str) -> None:
    """Lists the files of ``lines`` as landed, then commits the load."""
    append_load(lines.select("file_path").distinct(), manifest_path(table_dir), load)
    commit_load(lines.sparkSession, table_dir, load)
