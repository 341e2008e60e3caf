"""Stream consumers over the record topics.

Each consumer is a ``foreachBatch`` handler run by ``records.run_stream``; it
receives the micro-batch's new, distinct records and writes its output under
the micro-batch id, so restarts from the checkpoint neither lose nor repeat
anything.  Final answers are read back from those sink tables.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.functions.classes import NUM_CLASSES
from flowlearn.functions.hashing import salt, uniform
from flowlearn.functions.votes import class_totals_from_columns, positive_argmax
from flowlearn.functions.weights import log_weibull_value
from flowlearn.operators import small_forests
from flowlearn.operators.learners import finite, fit_forest, predict, predict_many
from flowlearn.operators.ledger import read_keyed
from flowlearn.streaming import records as R

# Training records that one task steps through by itself; the gradients of a larger window are summed over its tasks.
TASK_ROWS = 50_000
# Training records of a window whose forest is fitted inside one task; a larger window is fitted by MLlib.
FOREST_ROWS = 10_000
FOREST_COLUMNS = "start long, n_train long, n long, right long, " + small_forests.FOREST_SCHEMA
_INTS, _DOUBLES = pa.list_(pa.int32()), pa.list_(pa.float64())
FORESTS = pa.schema([("start", pa.int64()), ("n_train", pa.int64()), ("n", pa.int64()), ("right", pa.int64()), ("roots", _INTS),
                     ("feature", _INTS), ("threshold", _DOUBLES), ("left", _INTS), ("shares", _DOUBLES)])
# Members applied per scoring pass of the streaming ensemble.
MEMBERS_PER_PASS = 40


def _decoded(fresh: DataFrame) -> DataFrame:
    return R.decode(fresh)


# ---------------------------------------------------------------- typed records and counts

def records_handler(out_dir: str):
    def handle(fresh: DataFrame, batch_id: int) -> None:
        d = _decoded(fresh).persist()
        R.write_batch(d.where("valid").select("topic", "partition", "offset", "key_id", "role", "x", "label", "ts"),
                      os.path.join(out_dir, "records"), batch_id)
        R.write_batch(d.where(~F.col("valid")).select(*R.RECORD_KEY, "key", "value", "ts",
                                                      F.col("category").alias("reason")),
                      os.path.join(out_dir, "quarantine"), batch_id)
        d.unpersist()
    return handle


def counts_handler(out_dir: str):
    def handle(fresh: DataFrame, batch_id: int) -> None:
        counts = (fresh.groupBy("topic", R.window_start(F.col("ts")).alias("window_start"))
                  .agg(F.count("*").alias("n")))
        R.write_batch(counts, os.path.join(out_dir, "counts"), batch_id)
    return handle


def final_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per (topic, window_start): distinct records over all micro-batches, late ones in their own interval."""
    t = spark.read.parquet(os.path.join(out_dir, "counts"))
    return t.groupBy("topic", "window_start").agg(F.sum("n").cast("bigint").alias("n"))


# ---------------------------------------------------------------- binary logistic model

def margin(x, w: list[float]):
    """sum_j w_j x_j over the sanitised features, as one aggregate over the array."""
    coef = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(R.features(x), coef, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def predict_handler(out_dir: str, w: list[float]):
    def handle(fresh: DataFrame, batch_id: int) -> None:
        d = _decoded(fresh.where(F.col("topic") == R.TEST_TOPIC)).where("valid")
        m = margin(F.col("x"), w)
        out = d.select(*R.RECORD_KEY, m.alias("margin"), R.binary_target(F.col("label")).alias("target"))
        out = out.withColumn("prediction", F.when(F.nanvl("margin", F.lit(0.0)) > 0, 1).otherwise(0)).select(
            *R.RECORD_KEY, "margin", "prediction", "target")
        R.write_batch(out, os.path.join(out_dir, "predictions"), batch_id)
    return handle


def _gradient(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Summed gradient of the logistic loss over some records."""
    with np.errstate(over="ignore"):
        return (1.0 / (1.0 + np.exp(-(x @ w))) - y) @ x


def _step(w: np.ndarray, gradient: np.ndarray, n: int, t: int, rate: float) -> np.ndarray:
    return w - (rate / math.sqrt(t)) * gradient / n


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return x, batch.column("y").to_numpy()


def _windows_in_task(w: np.ndarray, steps: int, rate: float):
    """Takes all steps of whole windows, which come one after the other, in the task that holds them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = w
        parts = ((start, part) for batch in batches for start, part in _by_window(batch))
        for start, group in groupby(parts, key=lambda p: p[0]):
            x, y = (np.concatenate(a) for a in zip(*(_arrays(part) for _, part in group)))
            right = int(((x @ now > 0) == (y > 0)).sum())
            for t in range(1, steps + 1):
                now = _step(now, _gradient(x, y, now), len(y), t, rate)
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([len(y)]), pa.array([right]), pa.array([now.tolist()])],
                                             names=["start", "n", "right", "coefficients"])
    return run


def _by_window(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cuts a batch, sorted by window, where the window changes."""
    start = batch.column("start").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(start)) + 1).tolist(), len(start)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield int(start[a]), batch.slice(a, b - a)


def _summed(rows: DataFrame, w: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Gradient, number of records and right predictions at ``w``: one vector a task, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(w) + 2)
        for batch in batches:
            if batch.num_rows:
                x, y = _arrays(batch)
                total += [*_gradient(x, y, w), len(y), ((x @ w > 0) == (y > 0)).sum()]
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["g"])
    sums = rows.mapInArrow(run, "g array<double>").agg(*[F.sum(F.get("g", F.lit(j))) for j in range(len(w) + 2)]).first()
    return np.array(sums[:-2]), int(sums[-2]), int(sums[-1])


def stretches(sizes: list[tuple[int, int]], most: int) -> list[list[tuple[int, int]]]:
    """Windows (start, records) in time order, cut into stretches of at most ``most`` records or a single window."""
    out: list[list[tuple[int, int]]] = []
    for start, n in sorted(sizes):
        if out and sum(k for _, k in out[-1]) + n <= most:
            out[-1].append((start, n))
        else:
            out.append([(start, n)])
    return out


def sgd_handler(out_dir: str, d: int = 115, steps: int = 50, rate: float = 0.1):
    """Gradient steps per 10-second window, in time order; coefficients are stored under the micro-batch id.

    No record reaches the driver, and of a stretch of windows only the last coefficients do.  Windows that a task
    can hold are stepped there, many in one Spark job.  A larger window takes one job a step, whose tasks return the
    sums of their gradients.
    """
    coef_dir = os.path.join(out_dir, "coefficients")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        prior = read_keyed(spark, coef_dir, ["window_start", "coefficients", "batch_id"])
        w = np.zeros(d)
        if prior is not None:
            last = (prior.where(F.col("batch_id") < F.lit(int(batch_id)))
                    .orderBy(F.desc("batch_id"), F.desc("window_start")).limit(1).collect())
            if last:
                w = np.array(last[0]["coefficients"], dtype=float)
        rows = (_decoded(fresh).where(F.col("valid") & (F.col("topic") == R.TRAIN_TOPIC))
                .select(F.unix_micros(R.window_start(F.col("ts"))).alias("start"),
                        F.transform(R.features(F.col("x")), lambda v: F.nanvl(v, F.lit(0.0))).alias("x"),
                        R.binary_target(F.col("label")).cast("double").alias("y"))).persist()
        sizes = [(r["start"], r["n"]) for r in rows.groupBy("start").agg(F.count("*").alias("n")).collect()]
        schema = "start long, n long, right long, coefficients array<double>"
        out, stepped = [], []
        for stretch in stretches(sizes, TASK_ROWS):
            part = rows.where(F.col("start").between(stretch[0][0], stretch[-1][0]))
            if sum(n for _, n in stretch) <= TASK_ROWS:
                stepped.append(part.repartition(1).sortWithinPartitions("start").mapInArrow(
                    _windows_in_task(w, steps, rate), schema).persist())
                w = np.array(stepped[-1].orderBy(F.desc("start")).first()["coefficients"])
                continue
            start, first = stretch[0][0], None
            for t in range(1, steps + 1):
                gradient, n, right = _summed(part, w)
                first = right if first is None else first
                w = _step(w, gradient, n, t, rate)
            out.append((start, n, first, w.tolist()))
        table = reduce(DataFrame.unionByName, stepped, spark.createDataFrame(out, schema)).select(
            F.timestamp_micros("start").alias("window_start"), "n", (F.col("right") / F.col("n")).alias("prequential_accuracy"),
            "coefficients")
        R.write_batch(table, coef_dir, batch_id)
        for frame in [rows, *stepped]:
            frame.unpersist()
    return handle


# ---------------------------------------------------------------- streaming incremental ensemble

def _seed(*parts) -> int:
    return zlib.crc32(salt(*parts).encode()) & 0x7FFFFFFF


def member_log_weight(n_correct: int, n_eval: int, member_no: int) -> float | None:
    """ln of the Weibull weight of the ensemble's ``member_no``-th member, from 0; None without holdout rows.

    Logarithms, because the recency factor 1.04^k outgrows doubles after some 18,000 members.
    """
    if not n_eval:
        return None
    return log_weibull_value(n_correct / n_eval, member_no) if n_correct else float("-inf")


def _forests_in_task(seed: int, k: int):
    """Fits the forest of each whole window, and counts its right predictions on the window's holdout."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((start, part) for batch in batches for start, part in _by_window(batch))
        for start, group in groupby(parts, key=lambda p: p[0]):
            x, y, fit = (np.concatenate(a) for a in zip(*(
                (*_arrays(part), part.column("fit").to_numpy(zero_copy_only=False)) for _, part in group)))
            y, held = y.astype(int), ~fit
            if fit.all() or held.all():  # Where one side would be empty, all rows serve as both.
                fit = held = np.ones(len(y), dtype=bool)
            forest = small_forests.grow(x[fit], y[fit], k, _seed("stream-forest", seed, start))
            right = small_forests.predict({name: np.array(column) for name, column in forest.items()}, x[held], k) == y[held]
            yield pa.RecordBatch.from_pylist([{"start": start, "n_train": len(y), "n": int(held.sum()), "right": int(right.sum()), **forest}],
                                             schema=FORESTS)
    return run


def _votes_in_task(members: list[tuple[int, float, dict]], rest: float, k: int):
    """Adds the votes of ``members`` (start, weight, forest), newest first, to rows sorted by window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            starts, columns = batch.column("window_start").to_numpy(), {n: batch.column(n) for n in batch.schema.names}
            firsts = np.searchsorted(starts, np.array([start for start, _, _ in members]))
            voting = [(int(first), w, forest) for first, (_, w, forest) in zip(firsts, members) if first < len(starts)]
            x = columns["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(starts), -1)
            totals = np.column_stack([columns[f"t{c}"].to_numpy() for c in range(k)])
            is_open = np.array(columns["open"].to_numpy(zero_copy_only=False), dtype=bool)
            small_forests.add_votes(totals, x, is_open, voting, rest)
            so_far = np.searchsorted(np.sort(firsts), np.arange(len(starts)), side="right")
            columns |= {f"t{c}": pa.array(totals[:, c]) for c in range(k)}
            columns |= {"open": pa.array(is_open), "n_members": pa.array(columns["n_members"].to_numpy() + so_far.astype("int32"))}
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])
    return run


def ensemble_handler(out_dir: str, seed: int = 0, holdout: float = 0.3, threads: int = 8, k: int = NUM_CLASSES):
    """One weighted forest per 10-second window of train records; test records scored by all members so far.

    Windows that a task can hold are fitted there, many in one Spark job; a larger window is fitted by MLlib.
    """
    ledger_dir, acc_dir, forests_dir = (os.path.join(out_dir, name) for name in ("ledger", "accuracy", "forests"))
    columns = ["member_no", F.unix_micros("window_start").alias("start"), "log_weight", "model_path", "n_train", "batch_id"]

    def handle(fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        ledger = read_keyed(spark, ledger_dir, columns)
        if ledger is not None and not ledger.where(F.col("batch_id") == F.lit(int(batch_id))).isEmpty():
            return  # this micro-batch is already in the ledger
        prior = [] if ledger is None else sorted(tuple(r) for r in ledger.collect())
        d = (_decoded(fresh).where("valid")
             .select(F.unix_micros(R.window_start(F.col("ts"))).alias("start"), "topic",
                     finite(R.features(F.col("x"))).alias("x"), "label",
                     F.concat_ws(":", "topic", "partition", "offset").alias("_key"))).persist()
        part = uniform(salt("stream-holdout", seed), F.col("_key")) < F.lit(1.0 - holdout)
        train = d.where(F.col("topic") == R.TRAIN_TOPIC).withColumn("fit", part)
        large = [tuple(r) for r in train.groupBy("start").agg(F.count("*").alias("n"), F.count_if("fit"))
                 .where(F.col("n") > FOREST_ROWS).collect()]

        def fit(item):
            start, n, n_fit = item
            rows = train.where(F.col("start") == F.lit(start))
            fitted, held = (rows, rows) if n_fit in (0, n) else (rows.where("fit"), rows.where("not fit"))
            model = fit_forest(fitted, seed=_seed("stream-forest", seed, start), k=k)
            tested, right = predict(model, held, "p").agg(F.count("*"), F.count_if(F.col("p") == F.col("label"))).first()
            path = os.path.join(out_dir, "models", f"batch={batch_id}", f"window={start}")
            model.write().overwrite().save(path)
            return start, n, tested, right, path

        with ThreadPoolExecutor(max_workers=threads) as pool:
            fitted = list(pool.map(fit, large))
        small = (train.where(~F.col("start").isin([start for start, _, _ in large]))
                 .select("start", "x", F.col("label").cast("double").alias("y"), "fit", "_key")
                 .repartition(_tasks(spark), "start").sortWithinPartitions("start", "_key"))
        R.write_batch(small.mapInArrow(_forests_in_task(seed, k), FOREST_COLUMNS), forests_dir, batch_id)
        forests = read_keyed(spark, forests_dir, ["*"])
        if forests is not None:
            fitted += [(*r, None) for r in forests.where(F.col("batch_id") == F.lit(int(batch_id)))
                       .select("start", "n_train", "n", "right").collect()]
        new = [(no, start, member_log_weight(right, n, no), path, n_train, batch_id)
               for no, (start, n_train, n, right, path) in enumerate(sorted(fitted, key=lambda m: m[0]), len(prior))]

        test = d.where(F.col("topic") == R.TEST_TOPIC).select("_key", F.col("start").alias("window_start"), "x", "label")
        cached: list[DataFrame] = []
        scored = score_members(test, prior + new, len(prior), forests, cached, k)
        acc = (scored.groupBy(F.timestamp_micros("window_start").alias("window_start"))
               .agg(F.count("*").alias("n_test"), F.max("n_members").cast("int").alias("n_members"),
                    F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("ensemble_accuracy")))
        R.write_batch(acc, acc_dir, batch_id)
        table = spark.createDataFrame([m[:-1] for m in new], "member_no int, start long, log_weight double, model_path string, n_train long")
        R.write_batch(table.withColumn("window_start", F.timestamp_micros("start")).drop("start"), ledger_dir, batch_id)
        for frame in [d, *cached]:
            frame.unpersist()

    return handle


def score_members(test: DataFrame, members: list[tuple], first_new: int, forests: DataFrame | None, cached: list,
                  k: int = NUM_CLASSES) -> DataFrame:
    """Weighted vote of all members (rows of the ledger, by number) whose window precedes or equals each record's.

    Members of earlier micro-batches, those before ``first_new``, vote on every record.  The small forests vote
    first, the newest before the others and in passes of so many that a task can hold them; then MLlib's.
    """
    shift = _shift([m[2] for m in members])
    large = [(no, start, log, RandomForestClassificationModel.load(path)) for no, start, log, path, _, _ in members if path]
    small = {no: (start, scaled_weight(log, shift), batch) for no, start, log, path, _, batch in members if not path}
    rest = sum(w for _, w, _ in small.values()) + sum(scaled_weight(log, shift) for _, _, log, _ in large)
    rows = (test.select("_key", "window_start", "label", "x", *[F.lit(0.0).alias(f"t{c}") for c in range(k)],
                        F.lit(0).alias("n_members"), F.lit(True).alias("open"))
            .repartitionByRange(_tasks(test.sparkSession), "window_start", "_key").sortWithinPartitions("window_start", "_key"))
    for group in reversed(stretches([(no, n) for no, _, _, path, n, _ in members if not path], TASK_ROWS)):
        keys = {(small[no][2], small[no][0]): no for no, _ in group}
        wanted = [(F.col("batch_id") == F.lit(int(b))) & F.col("start").between(min(s for i, s in keys if i == b), max(s for i, s in keys if i == b))
                  for b in {b for b, _ in keys}]
        found = {keys[r["batch_id"], r["start"]]: {name: np.array(r[name]) for name in FORESTS.names[4:]}
                 for r in forests.where(reduce(Column.__or__, wanted)).collect()}
        voting = [(small[no][0] if no >= first_new else -2 ** 62, small[no][1], found[no]) for no in sorted(found, reverse=True)]
        rest = max(0.0, rest - sum(w for _, w, _ in voting))
        rows = rows.mapInArrow(_votes_in_task(voting, rest, k), rows.schema).persist()
        cached.append(rows)
    return score_in_passes(rows, large, first_new, cached, k, shift)


def _tasks(spark: SparkSession) -> int:
    """A fixed number of partitions: adaptive execution goes by size and would leave long work on little data to one task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _shift(log_weights: list[float | None]) -> float:
    """What to take off all log weights to keep them in the range of doubles: one factor leaves every vote unchanged."""
    return max(0.0, max((w for w in log_weights if w is not None), default=0.0) - 700.0)


def scaled_weight(log_weight: float | None, shift: float) -> float:
    return 0.0 if log_weight is None else math.exp(log_weight - shift)


def score_in_passes(test: DataFrame, members: list, first_new: int, cached: list, k: int = NUM_CLASSES,
                    shift: float | None = None) -> DataFrame:
    """Weighted vote of the members whose window precedes or equals each record's window.

    Members of earlier micro-batches vote on every record; a new member only on
    records of its own window or later.  Members are applied in passes of
    MEMBERS_PER_PASS, each pass adding its class totals, so the plan stays small
    however many members there are.  Each pass's totals are cached (and listed
    in ``cached`` for the caller to release once the batch is written).  ``single``
    is the prediction of the record's own window's member.  Class totals and ``n_members`` that ``test`` brings along
    are added to.
    """
    if shift is None:
        shift = _shift([w for _, _, w, _ in members])
    acc = test.select("_key", "window_start", "label", "x",
                      *[F.col(f"t{c}") if f"t{c}" in test.columns else F.lit(0.0).alias(f"t{c}") for c in range(k)],
                      F.col("n_members") if "n_members" in test.columns else F.lit(0).alias("n_members"),
                      F.lit(None).cast("int").alias("single"))
    for start in range(0, len(members), MEMBERS_PER_PASS):
        chunk = members[start:start + MEMBERS_PER_PASS]
        outs = [f"m{no}" for no, _, _, _ in chunk]
        scored = predict_many([m for _, _, _, m in chunk], acc, outs)
        active = [F.col("window_start") >= F.lit(ws) if no >= first_new else F.lit(True) for no, ws, _, _ in chunk]
        preds = [F.when(a, F.col(o)) for a, o in zip(active, outs)]
        totals = class_totals_from_columns(preds, [scaled_weight(w, shift) for _, _, w, _ in chunk], k)
        own = [F.when(F.col("window_start") == F.lit(ws), F.col(o)) for (_, ws, _, _), o in zip(chunk, outs)]
        n_active = sum((F.when(a, 1).otherwise(0) for a in active), F.lit(0))
        acc = scored.select(
            "_key", "window_start", "label", "x",
            *[(F.col(f"t{c}") + F.coalesce(totals[c], F.lit(0.0))).alias(f"t{c}") for c in range(k)],
            (F.col("n_members") + n_active).alias("n_members"), F.coalesce("single", *own).alias("single")).persist()
        cached.append(acc)
        if len(cached) > 1:  # fill this pass's cache, then let go of the one it was built from
            acc.count()
            cached.pop(0).unpersist()
    return acc.select("window_start", "label", "n_members", "single",
                      positive_argmax([F.round(F.col(f"t{c}"), 6) for c in range(k)]).alias("prediction"))
