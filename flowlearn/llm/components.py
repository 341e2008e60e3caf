"""Connected components of a graph that lies in a table of edges.

Each pass turns the edges into stars: every node moves its larger neighbours to
the smallest node next to it (large star), then its smaller neighbours (small
star).  The passes end when the edges no longer change: every node then hangs
on the smallest of its component.  Passes grow with the logarithm of the
longest path.  The edges stay in Spark; each pass is written to the shared
checkpoint folder, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlearn.session import stored


def components(edges: DataFrame) -> DataFrame:
    """``edges`` has the long columns a and b.  Returns node, root for every node with an edge, the root included.

    Repeated edges and loops are allowed.  An empty table gives an empty result.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    before = _digest(now)
    while before[0]:
        now = stored(_small_star(_large_star(now)), "edges")
        after = _digest(now)
        if after == before:
            break
        before = after
    return (now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def _digest(edges: DataFrame) -> tuple[int, int | None]:
    """Number of edges and a 64-bit digest of them in any order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
