"""Reproducible sampling and set operations.

All randomness comes from ``flowlearn.functions.hashing.uniform`` of the row
key and a seed, so results do not depend on partitioning or row order.

Weighted sampling without replacement uses exponential keys
(Efraimidis-Spirakis): each row with weight w > 0 gets key -ln(u)/w, and the k
smallest keys are exactly a sample of k successive weighted draws, in draw
order.  Finding the k-th smallest key never funnels the table through one
task: approximate quantiles cut the key range into buckets, bucket counts
(one small aggregate) locate the bucket holding the k-th key, and the search
narrows into that bucket until it holds few enough rows to order directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlearn.functions.hashing import salt, uniform

# The search orders rows directly once the candidate range holds at most this many rows.
DIRECT_ORDER_ROWS = 200_000
# Number of quantile buckets per narrowing step.
SEARCH_BUCKETS = 512


def random_split(df: DataFrame, fractions: Sequence[float] = (0.7, 0.3), seed: int = 0,
                 key: str = "row_id", part_col: str = "part") -> DataFrame:
    """Adds ``part``, 0-based: part i with probability fractions[i] (normalised), from row key and seed only."""
    total = float(sum(fractions))
    if total <= 0:
        raise ValueError("fractions must have a positive sum")
    u = uniform(salt("split", seed), F.col(key))
    expr = None
    acc = 0.0
    for i, f in enumerate(fractions[:-1]):
        acc += f / total
        expr = F.when(u < F.lit(acc), F.lit(i)) if expr is None else expr.when(u < F.lit(acc), F.lit(i))
    last = F.lit(len(fractions) - 1)
    return df.withColumn(part_col, (expr.otherwise(last) if expr is not None else last).cast("int"))


def exponential_key(weight, key, seed: int, purpose: str = "draw"):
    """-ln(u)/w for w > 0, null otherwise: smaller keys are drawn first."""
    u = uniform(salt(purpose, seed), key)
    return F.when(weight > 0, -F.log(u) / weight)


def _kth_smallest(keyed: DataFrame, k: int, key: str, m: int) -> tuple[float, object]:
    """The k-th smallest (_key, key) pair among the ``m`` rows of ``keyed`` (all with a non-null _key)."""
    lo, hi = None, None  # candidate range: lo < _key <= hi
    need = k
    cand = keyed
    while True:
        if m <= DIRECT_ORDER_ROWS:
            last = (cand.select("_key", key).orderBy("_key", key).limit(need)
                    .agg(F.max(F.struct("_key", key)).alias("m")).first()["m"])
            return last["_key"], last[key]
        probs = [i / SEARCH_BUCKETS for i in range(1, SEARCH_BUCKETS)]
        cuts = sorted(set(q for q in cand.approxQuantile("_key", probs, 1.0 / (4 * SEARCH_BUCKETS))))
        bucket = F.lit(len(cuts))
        for i in reversed(range(len(cuts))):
            bucket = F.when(F.col("_key") <= F.lit(cuts[i]), F.lit(i)).otherwise(bucket)
        counts = sorted((r["b"], r["n"]) for r in
                        cand.groupBy(bucket.alias("b")).agg(F.count("*").alias("n")).collect())
        seen = 0
        for b, n in counts:
            if seen + n >= need:
                new_lo = cuts[b - 1] if b > 0 else lo
                new_hi = cuts[b] if b < len(cuts) else hi
                need -= seen
                break
            seen += n
        if n == m:  # no progress (all keys equal): order the range directly
            last = (cand.select("_key", key).orderBy("_key", key).limit(need)
                    .agg(F.max(F.struct("_key", key)).alias("m")).first()["m"])
            return last["_key"], last[key]
        lo, hi, m = new_lo, new_hi, n
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_key") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("_key") <= F.lit(hi))
        cand = keyed.where(cond)


def weighted_split(df: DataFrame, k: int, seed: int = 0, key: str = "row_id", weight: str = "w",
                   flag: str = "selected") -> DataFrame:
    """Flags exactly k rows drawn without replacement, each draw proportional to weight.

    Rows with weight 0 (or null) are never drawn; asking for more rows than have
    positive weight is an error.  The rest are the rows with ``selected`` false.
    """
    keyed = df.withColumn("_key", exponential_key(F.col(weight), F.col(key), seed, "weighted_split"))
    positive = keyed.where(F.col("_key").isNotNull()).persist()
    try:
        n_pos = positive.count()
        if k > n_pos:
            raise ValueError(f"cannot draw {k} rows: only {n_pos} have a positive weight")
        if k <= 0:
            return keyed.drop("_key").withColumn(flag, F.lit(False))
        cut_key, cut_id = _kth_smallest(positive, k, key, n_pos)
    finally:
        positive.unpersist()
    chosen = (F.col("_key") < F.lit(cut_key)) | ((F.col("_key") == F.lit(cut_key)) & (F.col(key) <= F.lit(cut_id)))
    return keyed.withColumn(flag, F.coalesce(chosen, F.lit(False))).drop("_key")


def weighted_distinct_sample(values: DataFrame, k: int = 100, seed: int = 0, value: str = "device_id",
                             weight: str = "weight") -> DataFrame:
    """k distinct values by successive weighted draws rejecting repeats, with their draw number 1..k.

    ``values`` holds one row per distinct value and its weight.  The k smallest
    exponential keys are the draws in order; k is the size of the report, so
    the top-k runs as a bounded TakeOrderedAndProject.
    """
    keyed = values.withColumn("_key", exponential_key(F.col(weight), F.col(value), seed, "distinct_sample"))
    top = keyed.where(F.col("_key").isNotNull()).orderBy("_key", value).limit(int(k))
    return (top.withColumn("draw", F.row_number().over(Window.orderBy("_key", value)).cast("int"))
            .select(value, weight, "draw"))


def cumulative_batches(rows: DataFrame, last_step: int = 9, batch: str = "batch_id") -> DataFrame:
    """Step i holds every row of batches 0..i: each row repeats for steps batch_id..last_step."""
    return (rows.where(F.col(batch) <= F.lit(last_step))
            .withColumn("step", F.explode(F.sequence(F.col(batch).cast("int"), F.lit(last_step)))))


def replicate_rows(df: DataFrame, n: int = 2, copy_col: str = "copy") -> DataFrame:
    """Every row n+1 times, tagged copy 0..n (a generator, not a join)."""
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(0), F.lit(int(n)))))


def mix_training_set(labelled: DataFrame, pseudo: DataFrame, trust: float, seed: int = 0,
                     key: str = "row_id") -> DataFrame:
    """Bag union of every labelled row and each pseudo-labelled row with probability ``trust``."""
    take = uniform(salt("mix", seed), F.col(key)) < F.lit(float(trust))
    return (labelled.withColumn("source", F.lit("labelled"))
            .unionByName(pseudo.where(take).withColumn("source", F.lit("pseudo"))))
