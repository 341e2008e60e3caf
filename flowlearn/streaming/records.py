"""Keyed CSV records on two topics: publishing, decoding and stream consumers.

A record is ``(topic, partition, offset, key, value, ts)`` where ``value`` is one
headerless CSV line: an id, 114 statistics and a class name.  The source is a
broker (Kafka, when its connector is on the classpath) or a folder of record
files; either way the consumers run as Structured Streaming queries with a
checkpoint folder and ``foreachBatch`` handlers.

Exactly-once results on an at-least-once source come from the sinks: every
handler writes its output under the micro-batch id (dynamic partition
overwrite), so a replayed batch replaces its own output, and the record keys
seen so far are kept in a keys table written last.  A redelivered record (same
topic, partition, offset) is dropped by an anti-join against those keys.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.functions.classes import BENIGN_CODE, label_code
from flowlearn.operators.features import sanitize
from flowlearn.operators.ledger import read_keyed
from flowlearn.sources import capture_lines as cl

TRAIN_TOPIC = "flows-train"
TEST_TOPIC = "flows-test"
RECORD_KEY = ["topic", "partition", "offset"]
RECORD_SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "ts"]
WINDOW = "10 seconds"
# Records arrive up to six hours late.
LATENESS = 6 * 3600
# Record files that one micro-batch takes, in bytes; it always takes one file at least.
BATCH_BYTES = 1 << 30


# ---------------------------------------------------------------- publishing

def to_records(samples: DataFrame, train_topic: str = TRAIN_TOPIC, test_topic: str = TEST_TOPIC) -> DataFrame:
    """One record per sample row: topic by role, key = row_id, value = the 115 numbers and the class name.

    Numbers are written in Java's shortest round-trip form, so they read back
    bit for bit; a null element or class name becomes an empty field.
    """
    numbers = F.transform("x", lambda v: F.coalesce(v.cast("string"), F.lit("")))
    value = F.concat_ws(",", F.array_join(numbers, ",", ""), F.coalesce(F.col("label_name"), F.lit("")))
    topic = F.when(F.col("role") == "train", F.lit(train_topic)).otherwise(F.lit(test_topic))
    return samples.select(topic.alias("topic"), F.col("row_id").cast("string").alias("key"), value.alias("value"))


def publish(records: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Delivers records to Kafka when servers are given, else to a Parquet file sink at ``target``."""
    if kafka_servers:
        (records.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).save())
    else:
        records.write.mode("append").partitionBy("topic").parquet(target)


# ---------------------------------------------------------------- decoding

def decode(records: DataFrame, d: int = cl.NUM_FEATURES) -> DataFrame:
    """Adds ``valid``, ``key_id``, ``role``, ``x`` (unsanitised) and ``label`` from each record's value."""
    value = F.coalesce(F.col("value"), F.lit(""))
    cat = F.when(F.col("value").isNull(), F.lit("blank")).otherwise(cl.line_category(value, d))
    role = (F.when(F.col("topic") == TRAIN_TOPIC, F.lit("train"))
            .when(F.col("topic") == TEST_TOPIC, F.lit("test")))
    return (records
            .withColumn("category", cat)
            .withColumn("valid", F.col("category") == "valid")
            .withColumn("key_id", F.col("key").try_cast("bigint"))
            .withColumn("role", role)
            .withColumn("x", F.when(F.col("valid"), cl.parse_features(value, d)))
            .withColumn("label", F.when(F.col("valid"), label_code(cl.last_field(value)))))


def record_stream(spark: SparkSession, source: str, kafka_servers: str | None = None,
                  topics: tuple[str, ...] = (TRAIN_TOPIC, TEST_TOPIC), batch_bytes: int | None = None) -> DataFrame:
    """Both topics as one stream from the earliest offset, without committing offsets to the broker.

    A micro-batch takes files of ``batch_bytes`` together (``BATCH_BYTES`` by default), so the number of
    micro-batches follows the size of the input and not the number of its files.
    """
    if kafka_servers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", kafka_servers)
               .option("subscribe", ",".join(topics))
               .option("startingOffsets", "earliest")
               .option("enable.auto.commit", "false")
               .load())
        return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))
    return (spark.readStream.schema(RECORD_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES).parquet(source))


def file_glob(path: str) -> str:
    """A glob that matches exactly one file, usable as a file-stream source path."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


# ---------------------------------------------------------------- exactly-once micro-batches

def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's output under its batch id, replacing an earlier attempt of that batch."""
    (df.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def new_records(batch: DataFrame, batch_id: int, keys_dir: str) -> DataFrame:
    """Records of this micro-batch not seen in earlier ones; copies inside the batch count once.

    Only seen keys at or above the batch's lowest offset in each topic partition
    can collide with it, so the anti-join reads just that recent slice of the
    keys table (offset filters reach the Parquet scan), not the whole history.
    """
    fresh = batch.dropDuplicates(RECORD_KEY)
    seen = read_keyed(batch.sparkSession, keys_dir, RECORD_KEY + ["batch_id"])
    if seen is None:
        return fresh
    lows = fresh.groupBy("topic", "partition").agg(F.min("offset").alias("_low"))
    seen = (seen.where(F.col("batch_id") != F.lit(int(batch_id)))
            .join(F.broadcast(lows), ["topic", "partition"])  # one row per topic partition
            .where(F.col("offset") >= F.col("_low"))
            .select(*RECORD_KEY))
    return fresh.join(seen, RECORD_KEY, "left_anti")


def settle(fresh: DataFrame, batch_id: int, open_dir: str, lateness: int) -> DataFrame:
    """Records whose 10-second interval is over; the others wait in the table at ``open_dir``.

    An interval is over once a record arrived whose time is ``lateness`` seconds past the interval's end.  So an
    interval is handled once and whole, however its records were spread over micro-batches.  The waiting records
    are stored under the micro-batch id, with one more row that holds the latest time seen.
    """
    waiting = read_keyed(fresh.sparkSession, open_dir, fresh.columns + ["batch_id"])
    rows = fresh
    if waiting is not None:
        earlier = waiting.where(F.col("batch_id") < F.lit(int(batch_id)))
        last = earlier.agg(F.max("batch_id")).first()[0]
        rows = rows.unionByName(earlier.where(F.col("batch_id") == F.lit(last)).drop("batch_id"))
    latest = rows.agg(F.max("ts")).first()[0]
    over = F.coalesce(F.window("ts", WINDOW).end + F.make_dt_interval(secs=F.lit(lateness)) <= F.lit(latest), F.lit(False))
    rows = rows.select("*", over.alias("over"))
    clock = rows.sparkSession.range(1).select(*[
        (F.lit(latest) if f.name == "ts" else F.lit(None)).cast(f.dataType).alias(f.name) for f in fresh.schema])
    write_batch(rows.where("not over and topic is not null").drop("over").unionByName(clock), open_dir, batch_id)
    return rows.where("over and topic is not null").drop("over")


def _finish(spark: SparkSession, open_dir: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Handles the intervals that still wait after the last record of a finite source."""
    waiting = read_keyed(spark, open_dir, RECORD_COLUMNS + ["batch_id"])
    if waiting is None:
        return
    last = waiting.agg(F.max("batch_id")).first()[0]
    rows = waiting.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
    left = rows.where("topic is not null")
    if left.isEmpty():
        return
    handler(left, last + 1)
    write_batch(rows.where("topic is null"), open_dir, last + 1)


def run_stream(stream: DataFrame, out_dir: str, handler: Callable[[DataFrame, int], None],
               available_now: bool = True, processing_time: str = WINDOW, lateness: int | None = None):
    """Runs ``handler(new_distinct_records, batch_id)`` on every micro-batch, then records the batch's keys.

    With ``available_now`` the query processes everything present and stops
    (a restart continues from the checkpoint); otherwise it triggers every
    ``processing_time`` and the caller owns the returned query.

    With ``lateness``, in seconds, the handler gets whole 10-second intervals in
    time order, each once it is over (see ``settle``); ids then count in twos, and
    the odd ones are for what was left at the end of a finite source.  A record
    that comes later still is handled as an interval of its own.
    """
    keys_dir, open_dir = os.path.join(out_dir, "keys"), os.path.join(out_dir, "open")

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = new_records(batch, batch_id, keys_dir).persist()
        if lateness is None:
            handler(fresh, batch_id)
        else:
            handler(settle(fresh, 2 * batch_id, open_dir, lateness), 2 * batch_id)
        write_batch(fresh.select(*RECORD_KEY).sortWithinPartitions("topic", "partition", "offset"),
                    keys_dir, batch_id)
        fresh.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if lateness is not None:
            _finish(stream.sparkSession, open_dir, handler)
    return query


def window_start(ts: Column) -> Column:
    """Start of the epoch-aligned 10-second interval holding ``ts``."""
    return F.window(ts, WINDOW).start


def binary_target(label: Column) -> Column:
    """1 for attack traffic (any class but benign), 0 for benign."""
    return F.when(label != F.lit(BENIGN_CODE), F.lit(1)).otherwise(F.lit(0))


def features(x: Column) -> Column:
    return sanitize(x)
