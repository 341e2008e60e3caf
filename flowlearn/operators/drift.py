"""How far each statistic of a batch has moved from all earlier batches.

The distance is that of Kolmogorov and Smirnov: the greatest difference between two shares, of the batch's
values up to some number and of the earlier values up to it.  It is exact.

Equal values of a batch are counted first.  For a batch's value we then need how many earlier values are at
most as large.  Comparing every batch with every earlier one would repeat the early values once a batch.
Instead batches are numbered and paired as in a binary tree: at each level a batch reads the running count
of the neighbouring block before it, and the blocks of all levels together are exactly the earlier batches.
So a value is repeated once a level, log2(batches) times in all.

The running counts go over range partitions: each partition counts by itself and adds the totals of those
before it, so no batch and no statistic has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlearn.session import stored


def running_sums(rows: DataFrame, group: list[str], order: str, value: str) -> DataFrame:
    """Adds ``upto`` and ``below``: the sum of ``value`` over the group's rows up to, and before, the row's ``order``.

    Rows of equal order count together.
    """
    ranged = stored(rows.repartitionByRange(*group, order).withColumn("part", F.spark_partition_id()), "ranges")
    # One row for each group in each partition, so all but a few groups have a single one.
    parts = ranged.groupBy("part", *group).agg(F.sum(value).alias("own"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", *group, F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part", *group).orderBy(order)
    upto = F.sum(value).over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    level = F.sum(value).over(inside.rangeBetween(Window.currentRow, Window.currentRow))
    summed = ranged.withColumn("upto", upto).withColumn("below", F.col("upto") - level)
    return summed.join(parts, ["part", *group]).select(
        *rows.columns, (F.col("upto") + F.col("offset")).alias("upto"), (F.col("below") + F.col("offset")).alias("below"))


def feature_drift(samples: DataFrame) -> DataFrame:
    """batch_id, feature, n, n_earlier and distance for each batch and statistic with values in it and before it.

    Reads batch_id and x.  Element 0 is an identifier and left out, the others count by their absolute value.
    Null and NaN are left out, infinite values count.
    """
    values = samples.select("batch_id", F.posexplode("x").alias("feature", "v")).where("feature > 0 and v is not null and not isnan(v)")
    counts = stored(values.groupBy("batch_id", "feature", F.abs("v").alias("v")).agg(F.count("*").alias("n")), "value-counts")
    sizes = counts.groupBy("batch_id", "feature").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("feature").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("n_earlier", F.sum("n").over(before))

    batches = [r[0] for r in counts.select("batch_id").distinct().orderBy("batch_id").collect()]
    if not batches:
        return sizes.select("batch_id", F.col("feature").cast("int"), "n", "n_earlier", F.lit(0.0).alias("distance"))
    number = F.array_position(F.array(*[F.lit(b) for b in batches]), F.col("batch_id")).cast("int") - 1
    # Level -1 is the batch itself, where it both adds and reads.
    levels = [F.struct(F.lit(-1).alias("level"), F.col("number").alias("block"), F.col("n").alias("adds"), F.lit(True).alias("reads"))]
    for level in range((len(batches) - 1).bit_length()):
        reads = F.shiftright("number", level).bitwiseAND(F.lit(1)) == 1
        levels.append(F.struct(F.lit(level).alias("level"), F.shiftright("number", level + 1).alias("block"),
                               F.when(reads, F.lit(0)).otherwise(F.col("n")).alias("adds"), reads.alias("reads")))
    dealt = counts.withColumn("number", number).select("batch_id", "feature", "v", F.inline(F.array(*levels)))
    ranks = running_sums(dealt, ["feature", "level", "block"], "v", "adds").where("reads")
    total = lambda column, own: F.sum(F.when((F.col("level") == -1) == F.lit(own), F.col(column)).otherwise(0))
    ranks = ranks.groupBy("batch_id", "feature", "v").agg(*[
        total(column, own).alias(f"{side}_{column}") for column in ("upto", "below") for side, own in (("own", True), ("earlier", False))])
    # Between two of the batch's values only the earlier share grows, so the greatest difference is at, or just before, one of them.
    gap = lambda column: F.abs(F.col(f"own_{column}") / F.col("n") - F.col(f"earlier_{column}") / F.col("n_earlier"))
    return (ranks.join(sizes.where("n_earlier > 0"), ["batch_id", "feature"])
            .groupBy("batch_id", F.col("feature").cast("int").alias("feature"), "n", "n_earlier")
            .agg(F.max(F.greatest(gap("upto"), gap("below"))).alias("distance")))
