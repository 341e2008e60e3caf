"""Near copies of documents: sets of word shingles that overlap almost wholly.

1. One-permutation hashing: the shingle hashes of a text fall into 256 bins by
   their top bits, and each bin keeps its smallest.  An empty bin takes the value
   of a filled one, chosen by the bin's own fixed random order (optimal
   densification), so that short texts compare fairly too.
2. Six bins form a band, 42 bands in all.  Two texts with a similarity of 0.8
   miss each other in every band with a chance of 3 in a million.
3. In each band, texts with the same bins hang on the smallest of them: a star,
   with as many edges as texts, where all pairs would be quadratic.  Stars that
   touch form a family.  Any two texts that share a band are in one family.
4. Inside the families every link is confirmed on the full shingle sets, in
   blocks of bounded size.  A large family is dealt over many blocks.
5. The confirmed links give the groups of near copies.

Texts with the same shingles count as one until the end, so a text copied a
million times costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlearn.llm.components import components
from flowlearn.llm.words import mix, slices, word_hashes, words
from flowlearn.session import stored

BINS, BAND = 256, 6
BLOCK_SETS, BLOCK_SHINGLES = 512, 1_000_000
_ORDER = np.random.default_rng(7).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words; a shorter text is one run."""
    w = words(texts, lower=True)
    h = word_hashes(w)
    runs = h.copy()
    for i in range(1, size):
        runs = mix(runs[:-1] * _STEP + h[i:])
    out = []
    for a, b in zip(w.first[:-1], w.first[1:]):
        if b - a >= size:
            found = np.sort(runs[a:b - size + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            one = h[a:a + 1]
            for x in h[a + 1:b]:
                one = mix(one * _STEP + x)
            out.append(one)
        else:
            out.append(h[:0])
    return out


def set_key(shingles: np.ndarray) -> np.int64:
    """A 64-bit key of the whole set."""
    return mix(np.atleast_1d(mix(shingles ^ _STEP).sum(dtype=np.uint64) + np.uint64(len(shingles)))).view(np.int64)[0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, with empty bins filled from others; the set isn't empty."""
    bins = (shingles >> np.uint64(56)).astype(np.int16)
    at = np.flatnonzero(np.diff(bins, prepend=-1))
    filled, out = bins[at], np.zeros(BINS, np.uint64)
    out[filled] = shingles[at]
    empty = np.ones(BINS, bool)
    empty[filled] = False
    empty = np.flatnonzero(empty)
    out[empty] = out[filled[_ORDER[empty][:, filled].argmin(axis=1)]]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band and row; keys of different bands differ."""
    bands = signatures[:, :BINS // BAND * BAND].reshape(len(signatures), -1, BAND)
    keys = np.arange(bands.shape[1], dtype=np.uint64)[None, :] + _STEP
    for i in range(BAND):
        keys = mix(keys * _STEP + bands[:, :, i])
    return keys.view(np.int64)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                sets = shingle_sets(batch.column("text"), size)
                some = [s for s in sets if len(s)]
                keys = band_keys(np.stack([signature(s) for s in some])) if some else np.empty((0, 42), np.int64)
                at = np.cumsum([0, *(BINS // BAND * bool(len(s)) for s in sets)], dtype=np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_id": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    "bands": pa.ListArray.from_arrays(pa.array(at), pa.array(keys.ravel()))})
    return run


def _sets_of_texts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                sets = shingle_sets(batch.column("text"), size)
                yield pa.record_batch({
                    **{name: batch.column(name) for name in ("set_id", "family", "bundle", "parts")},
                    "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sorted sets share, by products of 0/1 matrices over the shared values."""
    value, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    column = np.cumsum(np.concatenate(([True], value[1:] != value[:-1]))) - 1
    often = np.bincount(column)[column] > 1
    column, owner = column[often], owner[often]
    column = np.unique(column, return_inverse=True)[1]
    shared = np.diag([float(len(s)) for s in sets])
    for a in range(0, int(column.max(initial=-1)) + 1, 2048):
        part = slice(*np.searchsorted(column, [a, a + 2048]))
        x = np.zeros((len(sets), 2048), np.float32)
        x[owner[part], column[part] - a] = 1
        shared += np.triu(x @ x.T, 1) + np.tril(x @ x.T, -1)
    return shared


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches by links of at least ``percent`` per cent similarity."""
    shared, size = shared_counts(sets), np.array([len(s) for s in sets], np.float64)
    linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        if root[i] < 0:
            root[i], todo = i, [i]
            while todo:
                found = np.flatnonzero(linked[todo.pop()] & (root < 0))
                root[found] = i
                todo.extend(found)
    return root


def _confirm(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        for _, family in group.groupby("family"):
            family = family.drop_duplicates("set_id")
            ids = family["set_id"].to_numpy()
            root = linked_sets([np.frombuffer(s, np.uint64) for s in family["shingles"]], percent)
            moved = np.flatnonzero(root != np.arange(len(ids)))
            a.append(ids[moved])
            b.append(ids[root[moved]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100, also by chains.

    Reads doc_id and text; words are split at ASCII white space and compare with
    A-Z as a-z.  Returns one row per row of ``docs``: doc_id, text_key (xxhash64 of
    the text), n_shingles, component_id (smallest doc_id of the group).  A null or
    blank text has no shingles and stays alone.  Rows with the same doc_id and text
    get the same answer.  A null doc_id is named by the others of its group.
    Two different sets share a 64-bit key with a chance of about 1 in 10**19.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    rows = stored(texts.mapInArrow(
        _describe(shingle), "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>"), "signatures")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("copy"), F.min("doc_id").alias("least"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    sets = stored(sets, "sets")
    families = components(_stars(sets))
    links = _links(texts, sets, families, shingle, percent)
    groups = components(links)
    named = sets.select("set_id", "least").join(
        groups.select(F.col("node").alias("set_id"), "root"), "set_id", "left").select(
        "set_id", "least", F.coalesce("root", "set_id").alias("root"))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(names, "root").select("set_id", "component_id")
    return rows.drop("bands").join(named, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _stars(sets: DataFrame) -> DataFrame:
    """Edges from every set to the smallest one with the same key in a band."""
    keys = sets.select("set_id", F.explode("bands").alias("band"))
    centres = keys.groupBy("band").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b <> last")
    return keys.join(centres.select("band", "b"), "band").where("set_id <> b").select(
        F.col("set_id").alias("a"), "b").distinct()


def _links(texts: DataFrame, sets: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links inside families, each block's as stars.

    A family goes whole into a bundle with others, or, if too large for one, is
    dealt over n parts: a block then holds two of them, and each two parts meet.
    """
    members = families.select(F.col("node").alias("set_id"), F.col("root").alias("family")).join(
        sets.select("set_id", "copy", "n_shingles"), "set_id")
    size = members.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    size = size.withColumn("parts", F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES)))
    bundles = members.agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))).first()[0]
    if not bundles:
        return members.select(F.col("set_id").alias("a"), F.col("family").alias("b"))
    bundle = F.when(F.col("parts") > 1, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(bundles)))
    members = members.join(size.select("family", "parts"), "family").select(
        F.col("copy.doc_id").alias("id"), F.col("copy.text_key").alias("key"), "set_id", "family", "parts",
        bundle.alias("bundle"))
    # One text stands for each set; it is found again by its document and key.
    found = texts.join(members, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    sets_again = found.select("set_id", "family", "bundle", "parts", "text").mapInArrow(
        _sets_of_texts(shingle), "set_id long, family long, bundle long, parts long, shingles binary")
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    dealt = sets_again.withColumn("part", part).withColumn("part2", F.explode(F.expr("sequence(0L, parts - 1)")))
    return (dealt.groupBy("bundle", F.least("part", "part2").alias("first"), F.greatest("part", "part2").alias("second"))
            .applyInPandas(_confirm(percent), "a long, b long"))


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id; all its columns."""
    gone = near_copies(docs, shingle, percent).where("not doc_id <=> component_id").select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    text = F.xxhash64(F.coalesce("row.text", F.lit("")))
    kept = rows.join(gone, (text == F.col("key")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("id")), "left_anti")
    return kept.select("row.*")
