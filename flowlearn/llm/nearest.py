"""Nearest neighbours by largest inner product, with multiprobe hashing.

Index.  A vector gets one more coordinate so that all have the same length; the nearest by
distance is then the one with the largest inner product.  A table of the index projects the
vectors on a few random directions (normal, hence 2-stable) and cuts each projection into
intervals of equal width.  The intervals of a vector name its bucket.

Search.  Along a random direction, a neighbour at distance r lies off the query by r times a
normal number.  So each interval holds it with a known chance, and a bucket with the product
of them.  A query visits its own bucket and the perturbed ones around it in the order of that
chance, until together they hold a neighbour with the chance asked for.  The distance r comes
from a few sampled queries that are compared with all vectors.

Ranking.  Queries and vectors of a bucket meet in blocks of bounded size, whatever the bucket's
size.  Each block compares them exactly and keeps the best of each query; the blocks of all
tables are then merged.  A block passes on only scores above the query's floor: how many
deviations above the mean score the last neighbour lies is known from the sampled queries, and
the floor is the least of these.  A query that finds fewer than asked for above its floor, or in
its buckets, is compared with all vectors, in blocks too.

Vectors without any structure can't be told apart by a few projections: of 51,282 uniform ones in
64 dimensions a query compares 94%.  The index saves work where vectors form clusters.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlearn.session import stored

TABLES, BUCKET_ROWS, BLOCK_ROWS = 2, 6_000, 8_000
WIDTH = 2.0
CHANCE = 0.98
SAMPLE, SPREAD_SAMPLE = 128, 4_096


class Tables(NamedTuple):
    """``directions``: per table a matrix of one column per projection; ``shift``: where intervals begin."""

    directions: np.ndarray
    shift: np.ndarray
    width: float
    longest: float

    def project(self, table: int, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Places in units of the interval width.  A query has 0 in the added coordinate."""
        rest = self.longest ** 2 - np.einsum("ij,ij->i", vectors, vectors)
        extra = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(rest, 0))
        return (np.column_stack([vectors, extra]) @ self.directions[table]) / self.width + self.shift[table]


def make_tables(dimension: int, n: int, longest: float, seed: int = 11) -> Tables:
    """Enough projections for buckets of about BUCKET_ROWS vectors, all of the length ``longest`` by now."""
    random = np.random.default_rng(seed)
    # A projection's deviation is the vectors' length.  With intervals of two deviations it splits the vectors about in two and a half.
    projections = max(0, math.ceil(math.log(max(n / BUCKET_ROWS, 1)) / math.log(2.5)))
    return Tables(random.standard_normal((TABLES, dimension + 1, projections)), random.random((TABLES, projections)),
                  WIDTH * longest, longest)


def _normal(x: np.ndarray) -> np.ndarray:
    """The normal distribution function."""
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2)))


def probes(place: np.ndarray, reach: float, chance: float) -> list[tuple[int, ...]]:
    """Buckets to visit for a query at ``place``, likeliest first, until they sum up to ``chance``.

    ``reach`` is the neighbour's distance in interval widths.
    """
    choices = []
    far = max(1, math.ceil(3.5 * reach))
    for x in place:
        cells = np.arange(math.floor(x) - far, math.floor(x) + far + 1)
        p = np.diff(_normal((np.append(cells, cells[-1] + 1) - x) / max(reach, 1e-9)))
        order = np.argsort(-p, kind="stable")
        choices.append((cells[order].tolist(), p[order].tolist()))
    start = (0,) * len(choices)
    agenda, seen = [(-math.prod(p[0] for _, p in choices), start)], {start}
    found, total = [], 0.0
    while agenda and total < chance:
        p, ranks = heapq.heappop(agenda)
        found.append(tuple(cells[r] for (cells, _), r in zip(choices, ranks)))
        total -= p
        for i, r in enumerate(ranks):
            further = (*ranks[:i], r + 1, *ranks[i + 1:])
            if r + 1 < len(choices[i][1]) and further not in seen:
                seen.add(further)
                heapq.heappush(agenda, (-math.prod(c[1][k] for c, k in zip(choices, further)), further))
    return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _bucket_rows(tables: Tables):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for t in range(TABLES if len(frame) else 0):
                cells = np.floor(tables.project(t, _matrix(frame["vector"]))).astype(int)
                yield frame.assign(bucket=[f"{t}:{','.join(map(str, c))}" for c in cells.tolist()])
    return run


def _bucket_queries(tables: Tables, reach: float, chance: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for t in range(TABLES if len(frame) else 0):
                places = tables.project(t, _matrix(frame["vector"]), queries=True)
                visits = [[f"{t}:{','.join(map(str, c))}" for c in probes(x, reach, chance)] for x in places]
                yield frame.drop(columns="vector").assign(buckets=visits)
    return run


class Scores(NamedTuple):
    """Spread of a query's scores, from a sample of the vectors: their mean and covariance."""

    mean: np.ndarray
    covariance: np.ndarray

    def at(self, queries: np.ndarray, deviations: float) -> np.ndarray:
        spread = np.sqrt(np.maximum(np.einsum("ij,ij->i", queries @ self.covariance, queries), 0))
        return queries @ self.mean + deviations * spread

    def deviations(self, queries: np.ndarray, score: np.ndarray) -> np.ndarray:
        spread = self.at(queries, 1) - self.at(queries, 0)
        return np.where(spread > 0, (score - self.at(queries, 0)) / np.where(spread > 0, spread, 1), -math.inf)


def _best_of_block(k: int, scores: Scores | None = None, deviations: float = -math.inf):
    """The best of each query in a block; with ``scores`` only those at least ``deviations`` above the query's mean."""
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, x = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])
        longest, n, out = np.sqrt(np.einsum("ij,ij->i", x, x).max()), min(k, len(ids)), []
        for at in range(0, len(queries), 256):
            part = queries.iloc[at:at + 256]
            own, q = part["query_id"].to_numpy(), _matrix(part["vector"])
            near = q @ x.T
            near[own[:, None] == ids[None, :]] = -np.inf
            # Everything as near as the last of the best, but for rounding; the merge breaks ties.
            edge = np.partition(near, len(ids) - n, axis=1)[:, len(ids) - n]
            if scores and deviations > -math.inf:
                edge = np.maximum(edge, scores.at(q, deviations))
            edge -= 1e-15 * x.shape[1] * longest * np.sqrt(np.einsum("ij,ij->i", q, q))
            row, column = np.nonzero((near >= edge[:, None]) & (near > -np.inf))
            # A product of matrices may round equal vectors differently; the sum of a row doesn't.
            out.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": (q[row] * x[column]).sum(axis=1)}))
        return pd.concat(out)
    return run


def _last_neighbours(vectors: DataFrame, sample: np.ndarray, k: int) -> np.ndarray:
    """Score of the last of the k nearest of each sampled query, among all vectors."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                near = -np.sort(-(sample @ _matrix(frame["vector"]).T), axis=1)[:, :k + 1]
                yield pd.DataFrame({"query": np.repeat(np.arange(len(near)), near.shape[1]), "near": near.ravel()})
    best = Window.partitionBy("query").orderBy(F.desc("near"))
    found = vectors.mapInPandas(run, "query long, near double").withColumn("rank", F.row_number().over(best))
    last = found.where(F.col("rank") <= k + 1).groupBy("query").agg(F.min("near").alias("near"))
    return last.toPandas().sort_values("query")["near"].to_numpy()


def _compare(queries: DataFrame, visits: DataFrame, vectors: DataFrame, best) -> DataFrame:
    """Best pairs of the queries with the vectors of the buckets they visit; large buckets are dealt over several blocks on either side."""
    size = vectors.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")).join(
        visits.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_parts")), "bucket")
    left = visits.join(size, "bucket").join(queries, "query_id").select(
        "query_id", "vector", "bucket", F.pmod(F.xxhash64("query_id"), "query_parts").alias("query_part"),
        F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    right = vectors.join(size, "bucket").select(
        "vec_id", "vector", "bucket", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"),
        F.explode(F.expr("sequence(0L, query_parts - 1)")).alias("query_part"))
    keys = ["bucket", "query_part", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, "query_id long, vec_id long, score double")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that take part: not null, zero or short, every component finite."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null and size(vector) > 0 and exists(vector, v -> v <> 0)")
    rows = rows.where(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, chance: float = CHANCE) -> DataFrame:
    """The ``k`` nearest of every vector whose vec_id is divisible by ``every``, among all others.

    Reads vec_id and embedding.  Null, zero and non-finite vectors take no part, nor do those
    whose length isn't the usual one.  Returns query_id, rank (from 1), vec_id and score, the inner
    product in double precision; ties go to the smaller vec_id.  ``chance`` is how likely a
    neighbour is found in the buckets visited.  Repeated rows of one vec_id count once.  A query
    gets fewer than ``k`` only if there are no more candidates.
    """
    rows = usable_vectors(vectors).dropDuplicates(["vec_id"])
    # Of equal vectors only the k + 1 with the smallest vec_id can be among anyone's nearest.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    queries = stored(rows.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id"), "queries")
    rows = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    n, longest = rows.agg(F.count("*"), F.max(F.sqrt(squares))).first()
    if not n or queries.isEmpty():
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    sample = np.array([r["vector"] for r in queries.orderBy(F.xxhash64("query_id")).limit(SAMPLE).collect()])
    last = _last_neighbours(rows, sample, k)
    reach = float(np.quantile(np.sqrt(np.maximum(np.einsum("ij,ij->i", sample, sample) + longest ** 2 - 2 * last, 0)), 0.9))
    some = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("vec_id")).limit(SPREAD_SAMPLE).collect()])
    scores = Scores(some.mean(axis=0), np.atleast_2d(np.cov(some.T, bias=True)))
    tables = make_tables(sample.shape[1], n, longest)
    each = 1 - (1 - chance) ** (1 / TABLES)
    stored_rows = stored(rows.mapInPandas(_bucket_rows(tables), "vec_id long, vector array<double>, bucket string"), "buckets")
    visits = stored(queries.mapInPandas(_bucket_queries(tables, reach / tables.width, each),
                                        "query_id long, buckets array<string>"), "probes")
    visits = visits.select("query_id", F.explode("buckets").alias("bucket"))
    best = _best_of_block(k, scores, float(scores.deviations(sample, last).min()))
    found = stored(_compare(queries, visits, stored_rows, best), "found")
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    rest = stored(queries.join(full, "query_id", "left_anti"), "open-queries")
    blocks = math.ceil(n / BLOCK_ROWS)
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("string"))
    every_block = F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b.cast("string"))).alias("bucket")
    whole = _compare(rest, rest.select("query_id", every_block), dealt, _best_of_block(k))
    found = found.join(full, "query_id", "left_semi").unionByName(whole)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
