"""Idempotent keyed tables on plain Parquet folders.

``upsert_by_key`` stores a table partitioned by its key and writes with
dynamic partition overwrite: a key present in the new rows has its partition
replaced, every other key is kept untouched.  Merging the same rows again
leaves the table unchanged.  This suits registries whose key count is
modest (members, micro-batches); the data tables themselves append by file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlearn.session import has_data


def read_keyed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    if not has_data(spark, path):
        return None
    return spark.read.parquet(path).select(*columns)


def write_keyed_part(df: DataFrame, path: str, key: dict) -> None:
    """Overwrites the one partition folder of ``path`` named by ``key`` (e.g. trial=0/batch_id=3).

    Idempotent like ``upsert_by_key`` for a single key, without the staging of
    a dynamic-overwrite write; the partition columns come back on read.
    """
    folder = os.path.join(path, *[f"{k}={v}" for k, v in key.items()])
    df.drop(*key.keys()).write.mode("overwrite").parquet(folder)


def upsert_by_key(spark: SparkSession, rows: DataFrame, path: str, key: str | list[str]) -> DataFrame:
    """Merges ``rows`` into the table at ``path`` by ``key`` and returns the whole table."""
    columns = rows.columns
    keys = [key] if isinstance(key, str) else list(key)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys)
     .parquet(path))
    table = spark.read.parquet(path)
    return table.select(*[table[c].cast(rows.schema[c].dataType).alias(c) for c in columns])
