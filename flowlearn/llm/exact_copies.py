"""Exact copies of documents, found by looking closer in steps.

Texts can only be equal if they have the same length, and then the same hash of
their first characters.  Each step groups the rows that the last one left, on a
few bytes per row; most texts are alone by then.  Only rows of the groups that
are left have their whole text hashed (SHA-256).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlearn.session import stored

PREFIX = 256


def _text(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def _steps(text: Column) -> tuple[Column, Column]:
    return F.octet_length(text).alias("length"), F.xxhash64(F.substring(text, 1, PREFIX)).alias("prefix")


def copy_candidates(docs: DataFrame) -> DataFrame:
    """The pairs of length and prefix hash that several rows share."""
    length, prefix = _steps(_text())
    lengths = docs.groupBy(length).count().where("count > 1").select("length")
    rows = docs.select(length, prefix).join(lengths, "length", "left_semi")
    return rows.groupBy("length", "prefix").count().where("count > 1").select("length", "prefix")


def exact_copies(docs: DataFrame, all_digests: bool = False) -> DataFrame:
    """Finds texts that are identical; null counts as empty.

    Reads doc_id and text.  Returns one row per row of ``docs``: doc_id, keep_id
    (largest doc_id with this text), group_size (rows with this text), kept (the
    row bears keep_id) and digest (SHA-256 of the text in hex).  The digest is null
    for a text that was told apart sooner, unless ``all_digests`` asks for it on
    every row.  Repeated rows with the same doc_id share the answer.  A null doc_id
    is smaller than any other.
    """
    candidates = stored(copy_candidates(docs).withColumn("shared", F.lit(True)), "copy-candidates")
    text = _text()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_steps(text),
                       (F.sha2(text, 256) if all_digests else text).alias("content"))
    rows = rows.join(candidates, ["length", "prefix"], "left")
    digest = F.col("content") if all_digests else F.when(F.col("shared"), F.sha2("content", 256))
    rows = stored(rows.select("doc_id", "shared", digest.alias("digest")), "digests")
    groups = rows.where("shared").groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    found = rows.join(groups, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the largest doc_id; all its columns.

    Of repeated rows with the same doc_id and text exactly one stays.  Copies
    collapse inside each task before they are shuffled.
    """
    candidates = stored(copy_candidates(docs), "copy-candidates")
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.select("row", *_steps(_text("row.text")))
    alone = rows.join(candidates, ["length", "prefix"], "left_anti").select("row")
    shared = rows.join(candidates, ["length", "prefix"], "left_semi")
    one = shared.groupBy(F.sha2(_text("row.text"), 256)).agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return alone.unionByName(one.select("row")).select("row.*")
