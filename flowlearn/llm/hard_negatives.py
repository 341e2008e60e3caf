"""Hard negatives: for an anchor and each of its positives, close rows of other labels.

A positive with score p takes negatives whose score lies between ``low`` and ``high`` percent of p, so
every positive has a window of its own and the windows of one anchor overlap.  Comparing windows one
by one would rank most rows several times.  Instead the upper limits of the windows cut the line of
scores into slots that don't overlap.  Each task keeps the best ``k`` rows of every slot while it reads,
and the tasks' results are merged.  In descending order the slots of an anchor then form one short list,
and every window is answered from the part of it that begins at the window's own upper limit.

Anchors are taken in blocks of at most about ANCHOR_BLOCK; a block is sent to all tasks and meets
every row of the table in one pass.  Nothing else is broadcast, and a block's size doesn't depend on
the table.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlearn.session import stored, work_dir

ANCHOR_BLOCK = 32_768
# Anchors compared at a time inside a task, which bounds the matrix of scores.
ANCHORS_AT_ONCE = 256
NONE = np.iinfo(np.int64).min
FOUND = "anchor_id long, slot int, vec_id long, score long"


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of the integer rows of ``a`` and ``b``; an error if a percentage of one could leave 64 bits."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2 ** 53:  # exact in doubles, which multiply much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    if most >= 2 ** 56:
        raise ValueError("inner products of these vectors are too large for exact percentages; use a smaller scale")
    return a @ b.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest of each row and their ids, ties by smaller id.  ``ids`` ascend; NONE never counts."""
    k = min(k, scores.shape[1])
    edge = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
    above, level = scores > edge, scores == edge
    taken = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    column = np.nonzero(taken)[1].reshape(len(scores), k)
    return np.take_along_axis(scores, column, axis=1), ids[column]


def _best_of_slots(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: np.ndarray | None, k: int):
    """Per task, the best ``k`` rows of each anchor and slot.

    Without ``limits`` there is one slot for the rows of the anchor's label.  With them, slot j holds the
    rows of other labels from its limit down to above the next one.
    """
    slots = 1 if limits is None else limits.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.full((slots, len(ids), k), NONE)
        kept_ids = np.zeros((slots, len(ids), k), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch.column("vec_id").to_numpy()
            order = np.argsort(own)
            own, label = own[order], batch.column("label").to_numpy()[order]
            rows = _matrix(batch.column("vector"), batch.num_rows)[order]
            for at in range(0, len(ids), ANCHORS_AT_ONCE):
                part = slice(at, at + ANCHORS_AT_ONCE)
                scores = inner_products(vectors[part], rows)
                same = labels[part, None] == label[None, :]
                usable = same & (ids[part, None] != own[None, :]) if limits is None else ~same
                for j in range(slots):
                    inside = usable
                    if limits is not None:
                        inside = inside & (scores <= limits[part, j, None])
                        if j + 1 < slots:
                            inside &= scores > limits[part, j + 1, None]
                    if not inside.any():
                        continue
                    new, new_ids = best(np.where(inside, scores, NONE), own, k)
                    both = np.concatenate([kept[j, part], new], axis=1)
                    both_ids = np.concatenate([kept_ids[j, part], new_ids], axis=1)
                    first = np.lexsort((both_ids, ~both), axis=1)[:, :k]  # ~x falls as x grows, also for NONE
                    kept[j, part] = np.take_along_axis(both, first, axis=1)
                    kept_ids[j, part] = np.take_along_axis(both_ids, first, axis=1)
        slot, anchor, place = np.nonzero(kept != NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(kept_ids[slot, anchor, place]),
             pa.array(kept[slot, anchor, place])], names=["anchor_id", "slot", "vec_id", "score"])
    return run


def _merged(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id, label and the vector as whole numbers, floor(scale * x), of every row that takes part."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null and label is not null and size(vector) > 0")
    rows = rows.where(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("vector") == (length["n"] if length else 0))
    whole = F.transform("vector", lambda v: F.floor(v * F.lit(float(scale))))
    return (rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, k: int = 10, low: int = 30, high: int = 90,
                   scale: float = 256.0) -> DataFrame:
    """Up to ``k`` hard negatives for each anchor and positive.

    Reads vec_id, embedding and label.  Anchors are the rows whose vec_id is divisible by ``every``.  Each
    component x counts as floor(scale * x); a row's score is its inner product with the anchor, and ties go
    to the smaller vec_id.  The positives are the anchor's first ``positives`` other rows of its label, the
    negatives the first ``k`` rows of other labels whose score is at least ``low`` and at most ``high``
    percent of the positive's.  All rows of the table take part as candidates.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.  Rows
    with a null vec_id, label or vector, or with a null or non-finite component, take no part, nor do
    vectors whose length isn't the usual one.  Of several rows with one vec_id the one with the smallest
    label and vector counts.  A pair without negatives has no rows, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, scale), "whole-vectors")
    # One task per core whatever the table's size: every task adds at most k rows per anchor and slot.
    rows = rows.coalesce(spark.sparkContext.defaultParallelism)
    anchors = rows.where(F.col("vec_id") % every == 0)
    blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    found = work_dir(spark, "hard-negatives")
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        path = os.path.join(found, f"block={block}")
        _negatives_of_block(rows, table, positives, k, low, high).write.parquet(path)
    return spark.read.parquet(found).drop("block")


def _negatives_of_block(rows: DataFrame, anchors: pa.Table, positives: int, k: int, low: int, high: int) -> DataFrame:
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    vectors = _matrix(anchors["vector"], len(ids)) if len(ids) else np.zeros((0, 1), np.int64)
    near = _merged(rows.mapInArrow(_best_of_slots(ids, labels, vectors, None, positives), FOUND), positives)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  "positives")
    # The greatest whole scores that the windows allow, in descending order; missing positives leave empty slots.
    own = near.toArrow()
    limits = np.full((len(ids), positives), NONE)
    place = {anchor: i for i, anchor in enumerate(ids.tolist())}
    row = np.array([place[a] for a in own["anchor_id"].to_pylist()], dtype=int)
    order = np.lexsort((-own["positive_score"].to_numpy(), row))
    start = np.searchsorted(row[order], row[order])
    limits[row[order], np.arange(len(row)) - start] = own["positive_score"].to_numpy()[order] * high // 100
    slots = _merged(rows.mapInArrow(_best_of_slots(ids, labels, vectors, limits, k), FOUND), k)
    # At most ``positives`` times k rows an anchor, greatest score first.
    ranked = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("negative_id")))).alias("ranked"))
    suffix = F.slice(F.filter("ranked", lambda r: -r["below"] * 100 <= F.col("positive_score") * high), 1, k)
    window = F.filter(suffix, lambda r: -r["below"] * 100 >= F.col("positive_score") * low)
    return (near.join(ranked, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(window))
            .select("anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), "col.negative_id", "positive_score",
                    (-F.col("col.below")).alias("negative_score")))
