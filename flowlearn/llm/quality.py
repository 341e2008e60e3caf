"""Document quality learned from preferences: which of two documents is the better one.

A Bradley-Terry model gives each document a strength, here a weighted sum of its
features.  The chance that one is preferred to another is the logistic function of
the difference of their strengths, so a logistic regression on feature differences
without an intercept finds the weights.  The pairs come from labelled documents,
one good and one bad in each.

The cut between good and bad is a quantile of the strengths: as many labelled
documents lie below it as are labelled bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlearn.llm.words import mix, slices, word_hashes, words
from flowlearn.session import stored

MAX_PAIRS = 100_000
_KINDS = ("upper", "lower", "digit", "space", "stop", "mark", "other")
FEATURES = (*(f"share_{k}" for k in _KINDS), "log_words", "word_length", "odd_ends", "caps_words", "repeated_words",
            "repeated_pairs", "same_as_last", "top_word", "words_per_stop")


def _kinds() -> np.ndarray:
    kind = np.full(256, _KINDS.index("other"), np.int64)
    kind[33:127] = _KINDS.index("mark")
    for name, chars in (("upper", range(65, 91)), ("lower", range(97, 123)), ("digit", range(48, 58)),
                        ("space", (32, *range(9, 14))), ("stop", b".,;:?'\"-()")):
        kind[list(chars)] = _KINDS.index(name)
    return kind


_KIND = _kinds()


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, all zero for an empty one.  They describe form and repetition, not topics.

    Shares are taken over a few words or characters more than there are, so that a
    very short text isn't judged by a single capital or full stop.
    """
    w = words(texts)
    n, h, kind = len(texts), word_hashes(w), _KIND[w.data]
    size = np.diff(w.offsets)
    out = np.zeros((n, len(FEATURES)))
    owner = np.repeat(np.arange(n), size)
    out[:, :7] = np.bincount(owner * 7 + kind, minlength=n * 7).reshape(n, 7) / (size + 30)[:, None]
    count = np.diff(w.first)
    per_text = lambda values: np.bincount(w.row, values, n) / (count + 5)
    out[:, 7] = np.log1p(count)
    out[:, 8] = np.minimum(per_text(w.end - w.start), 50)
    last, second = kind[w.end - 1], kind[np.maximum(w.end - 2, w.start)]
    out[:, 9] = per_text(last == _KINDS.index("mark"))
    out[:, 10] = per_text((kind[w.start] == 0) & ((second == 0) | (second == _KINDS.index("mark"))))
    pairs = mix(h[:-1] + np.uint64(3) * mix(h[1:]))
    for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
        if b > a:
            seen = np.sort(h[a:b])
            edges = np.flatnonzero(np.concatenate(([True], seen[1:] != seen[:-1], [True])))
            out[i, 11] = (b - a - len(edges) + 1) / (b - a + 5)
            out[i, 14] = (np.diff(edges).max() - 1) / (b - a + 5)
        if b > a + 1:
            two = np.sort(pairs[a:b - 1])
            out[i, 12] = (two[1:] == two[:-1]).sum() / (b - a + 4)
            out[i, 13] = (h[a + 1:b] == h[a:b - 1]).sum() / (b - a + 4)
    stops = np.bincount(w.row, last == _KINDS.index("stop"), n)
    out[:, 15] = np.log1p(count / (1 + stops))
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            values = features(batch.column("text"))
            at = np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                                   "features": pa.ListArray.from_arrays(pa.array(at), pa.array(values.ravel()))})


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (xxhash64 of the text) and features of every whole text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    return rows.mapInArrow(_describe, "doc_id long, text_key long, features array<double>")


class QualityModel(NamedTuple):
    weights: list[float]
    cut: float
    scale: float

    def strength(self, features: str = "features") -> Column:
        return sum((F.col(features)[i] * w for i, w in enumerate(self.weights) if w), F.lit(0.0))

    def score(self, features: str = "features") -> Column:
        """0 to 1, over 0.5 above the cut."""
        return 1 / (1 + F.exp((self.cut - self.strength(features)) / self.scale))


def fit_quality(labelled: DataFrame, max_pairs: int = MAX_PAIRS) -> QualityModel:
    """Fits on rows of features and label (1 good, 0 bad; other rows are left out).

    About ``max_pairs`` pairs are formed: the rows are dealt into slots by a hash, and
    each good row meets each bad one of its slot.  Without both labels all documents
    score 0.5.
    """
    rows = labelled.where("label in (0, 1)").select("label", "features")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return QualityModel([0.0] * len(FEATURES), 0.0, 1.0)
    slots = max(1, round(good * bad / max_pairs))
    rows = rows.withColumn("slot", F.pmod(F.xxhash64("features"), F.lit(slots)))
    pairs = rows.where("label = 1").select("slot", F.col("features").alias("better")).join(
        rows.where("label = 0").select("slot", F.col("features").alias("worse")), "slot")
    # Half of the pairs are turned round, since a regression needs both outcomes.
    turned = F.pmod(F.xxhash64("better", "worse"), F.lit(2)) == 0
    gap = F.when(turned, F.zip_with("worse", "better", lambda a, b: a - b)).otherwise(
        F.zip_with("better", "worse", lambda a, b: a - b))
    pairs = stored(pairs.select(gap.alias("gap"), F.when(turned, 0.0).otherwise(1.0).alias("label")), "preferences")
    regression = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50, featuresCol="gap")
    weights = regression.fit(pairs.select(array_to_vector("gap").alias("gap"), "label")).coefficients.toArray().tolist()
    strength = QualityModel(weights, 0.0, 1.0).strength()
    share = bad / (good + bad)
    # Half way over the gap around the quantile, so that the cut touches neither side.
    near = rows.agg(F.percentile(strength, [share * 0.98, share + (1 - share) * 0.02, 0.25, 0.75])).first()[0]
    return QualityModel(weights, (near[0] + near[1]) / 2, max((near[3] - near[2]) / 4, 1e-6))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores all of ``docs`` with a model fitted on those that ``labels`` (doc_id, label) names.

    Returns one row per row of ``docs``: doc_id, text_key, score (0 to 1, higher is
    better).  Only the text counts for a score.  Null and repeated labels are left out
    or used once; an empty text is scored like any other.
    """
    rows = stored(document_features(docs), "quality-features")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "label").distinct()
    model = fit_quality(rows.join(known, "doc_id"))
    return rows.select("doc_id", "text_key", model.score().alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those that score under ``least``; all its columns."""
    bad = score_quality(docs, labels).where(F.col("score") < least).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("key")) & \
        F.col("row.doc_id").cast("long").eqNullSafe(F.col("id"))
    return rows.join(bad, same, "left_anti").select("row.*")
