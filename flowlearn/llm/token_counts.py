"""Token counts of documents, with a cache of counts by content.

A count depends on the text and on the tokenizer alone.  The cache is a table with a
digest of both and the count.  A run joins its documents to the cache by digest, encodes
each distinct text that isn't there once, and appends the new counts.  A later run over
the same or a grown corpus encodes only what is new.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlearn.llm.vocabulary import token_counter, version
from flowlearn.session import has_data, stored

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(path)
        for batch in batches:
            yield pa.record_batch({"content": batch.column("content"),
                                   "n_tokens": pa.array([count(t.as_py()) for t in batch.column("text")], pa.int64())})
    return run


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Counts the tokens of every whole text of ``docs``; null counts as empty.

    ``tokenizer_path`` is a tokenizers JSON file that every executor can read, and
    ``cache_path`` the folder of the cache table, made if absent.  Returns one row per
    row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens.  Special tokens are not added.
    A digest that two runs stored at once counts once.
    """
    spark, tokenizer = docs.sparkSession, version(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("content"))
    keys = stored(rows.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    misses = keys.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    if has_data(spark, cache_path):
        misses = misses.join(_cached(docs, cache_path, tokenizer), "content", "left_anti")
    # The text of a missing digest comes from one document; only those rows are encoded.
    misses = misses.select(F.col("content").alias("missing"), F.col("doc_id").alias("id")).hint("shuffle_hash")
    fresh = rows.join(misses, (F.col("content") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("id")))
    (fresh.select("content", "text").mapInArrow(_count(tokenizer_path), "content binary, n_tokens long")
     .select("content", F.lit(tokenizer).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path))
    return keys.join(_cached(docs, cache_path, tokenizer), "content").select("doc_id", "n_bytes", "n_tokens")


def _cached(docs: DataFrame, cache_path: str, tokenizer: str) -> DataFrame:
    cache = docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache_path)
    return cache.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
