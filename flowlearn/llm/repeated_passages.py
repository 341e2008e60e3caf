"""Passages that several documents share: runs of sentences that occur more than once.

Every run of consecutive sentences with at least three of them and 15 words is
hashed, starting at each sentence.  The runs are joined over all documents.  The
first occurrence of a repeated run stays (smallest doc_id, then position); the
sentences of all its other occurrences are removed.

A sentence ends after . ! or ?, with any closing quotes or brackets, and at a line
break.  In one of 20 words or more each word counts as a sentence, so a passage inside
running text is found from its first word to its last, wherever it stands.

Running text would give a row for every word.  Of its runs only anchors are joined: those
with the smallest hash among some NEAR neighbours.  Two texts that share NEAR runs in a row
(29 words) share an anchor.  Where a chain of repeated anchors ends, the runs around it are
compared with those around the anchor's first occurrence, which gives the passage's exact ends.
Shorter repeats inside running text may stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flowlearn.llm.words import field, hash_ranges, slices, word_hashes, words
from flowlearn.session import stored

SENTENCES, WORDS, LONG, NEAR = 3, 15, 20, 15
_NONE = np.uint64(2**64 - 1)
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True
_CLOSE = np.zeros(256, bool)
_CLOSE[[ord(c) for c in "\"')]}"]] = True


class Runs(NamedTuple):
    """Per text: ``first``, its first sentence; per sentence: ``start`` in the text's bytes, run hash and run end.

    ``running``: whether the sentence is a word of running text.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    has_run: np.ndarray
    hash: np.ndarray
    run_end: np.ndarray
    running: np.ndarray


def sentence_runs(texts: pa.Array, sentences: int = SENTENCES, least_words: int = WORDS) -> Runs:
    w = words(texts)
    n, h = len(w.start), word_hashes(w)
    last = w.end - 1
    for _ in range(2):
        last = np.where(_CLOSE[w.data[last]] & (last > w.start), last - 1, last)
    breaks = np.flatnonzero(w.data == 10)
    ends = _STOP[w.data[last]] if n else np.zeros(0, bool)
    ends[:-1] |= np.searchsorted(breaks, w.end[:-1]) < np.searchsorted(breaks, w.start[1:])
    ends[w.first[1:][w.first[1:] > w.first[:-1]] - 1] = True
    whole = np.cumsum(ends) - ends
    running = np.bincount(whole, minlength=1)[whole] >= LONG
    ends |= running
    end = np.flatnonzero(ends) + 1
    begin = np.concatenate(([0], end[:-1])).astype(np.int64) if n else end
    first = np.searchsorted(begin, w.first)
    # The run from sentence i ends before sentence ``to``: enough sentences, enough words, inside the text.
    to = np.maximum(np.arange(len(begin)) + sentences, np.searchsorted(end, begin + least_words) + 1)
    limit = np.repeat(first[1:], np.diff(first))
    has_run = to <= limit
    to = np.minimum(to, limit)
    return Runs(w.data, w.offsets, first, w.start[begin], has_run, hash_ranges(h, begin, end[to - 1]), to,
                running[begin])


def _slide(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``n`` values in a row."""
    count, size = len(values) - n + 1, 1
    while 2 * size <= n:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:count], values[n - size:n - size + count])


def anchors(r: Runs) -> np.ndarray:
    """Indices of the runs to join: all between sentences; in running text the smallest of any NEAR in a row."""
    row = np.repeat(np.arange(len(r.first) - 1), np.diff(r.first))
    hashes = np.where(r.has_run, r.hash, _NONE)
    # A gap on either side of a text keeps the choice free of its neighbours in the batch.
    place = np.arange(len(hashes)) + (NEAR - 1) * (row + 1)
    spaced = np.full(len(hashes) + (NEAR - 1) * len(r.first), _NONE)
    spaced[place] = hashes
    least = _slide(_slide(spaced, NEAR, np.minimum), NEAR, np.maximum)[place - NEAR + 1] if len(place) else hashes
    return np.flatnonzero(r.has_run & (~r.running | (least == hashes)))


def _origins(r: Runs, at: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Where the stretch of equal, overlapping runs begins that each run is part of ("la la la ...")."""
    order = np.lexsort((at, r.hash[at], row))
    a, text = at[order], row[order]
    new = np.ones(len(a), bool)
    new[1:] = (text[1:] != text[:-1]) | (r.hash[a[1:]] != r.hash[a[:-1]]) | (r.run_end[a[:-1]] <= a[1:])
    origin = np.empty_like(at)
    origin[order] = a[np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))]
    return origin


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            r = sentence_runs(batch.column("text"))
            at = anchors(r)
            row = np.searchsorted(r.first, at, "right") - 1
            begin = r.first[row]
            runs = {"at": pa.array(at - begin, pa.int32()), "size": pa.array(r.run_end[at] - at, pa.int32()),
                    "origin": pa.array(_origins(r, at, row) - begin, pa.int32()), "run": pa.array(r.hash[at].view(np.int64))}
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, r.first), pa.int32()),
                                             pa.StructArray.from_arrays(list(runs.values()), list(runs)))
            yield pa.record_batch({"key": batch.column("key"), "doc_id": batch.column("doc_id"), "runs": lists})


def _around(r: Runs, text: int, at: np.ndarray) -> np.ndarray:
    """Per run of a text the hashes, cut to 32 bits, of the runs up to NEAR - 1 before and after it; 0 where there is none."""
    a, b = r.first[text], r.first[text + 1]
    place = a + at[:, None] + np.arange(1 - NEAR, NEAR)
    inside = (place >= a) & (place < b)
    place = np.clip(place, a, b - 1)
    return np.where(inside & r.has_run[place], r.hash[place].astype(np.uint32), np.uint32(0))


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            r, wanted = sentence_runs(batch.column("text")), batch.column("wanted")
            for i in range(batch.num_rows):
                runs = wanted[i].values
                near = _around(r, i, np.asarray(runs.field("place")))
                yield pa.record_batch({"run": runs.field("run"), "near": pa.array([n.tobytes() for n in near], pa.binary())})


def _repeated(r: Runs, text: int, found: list[int], ends: list[dict] | None) -> np.ndarray:
    """Sentences of a text at which a repeated run starts: the anchors and what goes on around the ends of their chains."""
    at = np.array(found)
    if not ends:
        return at
    end = np.array([e["at"] for e in ends])
    near = np.frombuffer(b"".join(e["near"] for e in ends), np.uint32).reshape(len(end), -1)
    i, k = np.nonzero((near == _around(r, text, end)) & (near > 0))
    return np.union1d(at, end[i] + k + 1 - NEAR)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "row", "text"):
            texts, found, ends, total, gone = field(batch, "row", "text"), batch.column("found"), batch.column("ends"), [], []
            r, out = sentence_runs(texts), []
            for i in range(batch.num_rows):
                a, b, at = r.first[i], r.first[i + 1], found[i].as_py()
                total.append(int(b - a))
                if not at:
                    gone.append(0)
                    out.append(None)
                    continue
                drop = np.zeros(b - a + 1, np.int64)
                at = _repeated(r, i, at, ends[i].as_py())
                np.add.at(drop, at, 1)
                np.add.at(drop, r.run_end[a + at] - a, -1)
                drop = np.cumsum(drop)[:-1] > 0
                gone.append(int(drop.sum()))
                edge = np.append(r.start[a:b], r.offsets[i + 1])
                parts = [r.data[r.offsets[i]:edge[0]].tobytes()]
                turns = np.flatnonzero(np.diff(np.concatenate(([True], drop, [True]))))
                parts += [r.data[edge[j]:edge[k]].tobytes() for j, k in turns.reshape(-1, 2)]
                out.append(b"".join(parts).decode().rstrip() if drop[-1] else b"".join(parts).decode())
            yield pa.record_batch({"row": batch.column("row"), "text": pa.array(out, pa.string()),
                                   "n_sentences": pa.array(total, pa.int64()), "n_removed": pa.array(gone, pa.int64())})


def _removed_runs(docs: DataFrame) -> DataFrame:
    """key; found: sentences at which a repeated anchor starts that isn't the first of its kind; ends: see _repeated."""
    runs = stored(docs.mapInArrow(_hash_runs, "key long, doc_id long, runs array<struct<at int, size int, origin int, run long>>"),
                  "sentence-runs").select("key", "doc_id", F.inline("runs"))
    # The small sides are written first: Spark then splits a passage that very many documents share over several tasks.
    first = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "key", "origin", "at")).alias("first"))
    first = stored(first.where("n > 1").select("run", "first"), "first-runs")
    later = runs.join(first, "run").where("struct(doc_id, key, origin) <> struct(first.doc_id, first.key, first.origin)")
    later = later.groupBy("key").agg(F.array_sort(F.collect_set(F.struct(
        "at", "size", "run", F.col("first.key").alias("source"), F.col("first.at").alias("place")))).alias("found"))
    later = stored(later, "repeated-runs")
    ends = later.select("key", F.expr("""inline(filter(found, (x, i) ->
        coalesce(get(found, i - 1).at + get(found, i - 1).size < x.at, true) or
        coalesce(x.at + x.size < get(found, i + 1).at, true)))"""))
    wanted = ends.groupBy("source").agg(F.collect_set(F.struct("place", "run")).alias("wanted"))
    near = docs.join(wanted, F.col("key") == F.col("source")).select("text", "wanted").mapInArrow(
        _surroundings, "run long, near binary")
    near = stored(near.groupBy("run").agg(F.max("near").alias("near")), "surroundings")
    ends = ends.join(near, "run").groupBy("key").agg(F.collect_set(F.struct("at", "near")).alias("ends"))
    return later.select("key", F.col("found.at").alias("found")).join(ends, "key", "left")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes repeated passages from the texts of ``docs``.

    Reads doc_id and text.  Returns one row per row of ``docs``: row (all its columns
    as they were), text (what is left; unchanged, null included, if nothing is
    removed), n_sentences and n_removed.  A text with fewer than three sentences or
    15 words has no run and stays.  Rows with the same doc_id and text count as one
    document.  A null doc_id comes first.  A pattern shorter than a run that goes on and on
    ("la la la") is one passage and no repeat of itself.
    """
    def key(doc_id: str, text: str) -> Column:
        return F.xxhash64(F.col(doc_id).cast("long"), F.coalesce(text, F.lit("")))

    removed = _removed_runs(docs.select(key("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
                                        F.coalesce("text", F.lit("")).alias("text")))
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.join(removed, key("row.doc_id", "row.text") == F.col("key"), "left").select("row", "found", "ends")
    schema = StructType([rows.schema["row"], StructField("text", StringType()), StructField("n_sentences", LongType()),
                         StructField("n_removed", LongType())])
    cut = rows.mapInArrow(_cut, schema)
    return cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("row.text")))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages and without documents that had nothing else; its own columns.

    n_chars, if there is such a column, is counted anew for changed texts.
    """
    left = remove_repeated_passages(docs).where("n_removed = 0 or text <> ''")
    fresh = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        fresh["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("row.n_chars"))
    return left.select(*[fresh.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
