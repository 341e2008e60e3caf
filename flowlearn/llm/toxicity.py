"""Toxic passages: stretches of text whose words speak for toxicity more than chance allows.

Lexicon.  From labelled documents, the number of toxic and of clean documents with
each word is counted, and the same for word beginnings of 3 to 8 letters.  The toxic
share of a word is smoothed with a Dirichlet prior that sits at the share of its next
shorter beginning, so an unseen form of a word inherits from its stem.  A word's weight
is its log-odds over those of all documents, less a fixed drift that makes ordinary
text fall.  Only beginnings that toxic documents hold far more often than by chance have
a weight of their own.

Search.  One pass over a document's weights finds all maximal segments: stretches that
no longer or shorter one beats (Ruzzo and Tompa).  Only words over zero start or join
segments, the rest enters through running sums.  Every occurrence of a word takes part, so
a passage is found whatever stood before it.  Inside a segment a word speaks once: the
segment weighs as much as its best stretch does without repeats.

Calibration.  In clean text the best segment of n words follows an extreme-value
distribution.  Its two parameters come from the clean training documents; with them each
segment gets the number of such segments to expect by chance.  A document adds up the
surprise of its significant segments, less for words that earlier ones had, and a logistic
curve turns the sum into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlearn.llm.word_cache import WordCache
from flowlearn.session import stored

MAX_TRAINING_DOCS = 20_000
MAX_LEXICON = 50_000
STEMS = range(3, 9)
PRIOR, DRIFT, LEAST_SURPRISE = 4.0, 1.0, 9.0
_EDGES = " \t\r\n.,;:!?\"'()[]{}<>|*#$%&+=/\\-_~`^@"
# A toxic document that is missed weighs as much as so many false alarms.
MISS_COST = 3


class Segment(NamedTuple):
    """``start`` to ``end`` (exclusive) are word positions in the text split at white space."""

    start: int
    end: int
    weight: float


class ToxicityModel(NamedTuple):
    """``stems`` maps words and beginnings to weights; ``decay`` and ``rate`` describe chance; the rest scales the score."""

    stems: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    middle: float = 1.0

    def weight(self, word: str) -> float:
        word = word.lower().strip(_EDGES)
        found = self.stems.get(word + " ")
        for n in reversed(STEMS):
            if found is not None:
                return found
            if len(word) >= n:
                found = self.stems.get(word[:n])
        return -DRIFT if found is None else found

    def surprise(self, segment: Segment, n_words: int) -> float:
        """Minus the logarithm of how many such segments clean text of this length has."""
        return self.decay * segment.weight - math.log(self.rate * max(n_words, 1))

    def total(self, segments: list[Segment], words: list[str]) -> float:
        """Surprise of all significant segments.  A word's second one counts it half, the third a third, and so on."""
        total, times = 0.0, Counter()
        for s in segments:
            surprise = self.surprise(s, len(words))
            if surprise > 0:
                toxic = {w.lower().strip(_EDGES) for w in words[s.start:s.end] if self.weight(w) > 0}
                times.update(toxic)
                total += surprise * sum(1 / times[w] for w in toxic) / len(toxic)
        return total

    def score(self, total: float) -> float:
        return 1 / (1 + math.exp(min(500.0, self.slope * (self.middle - total))))


class _Weights(WordCache):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.compute = model.weight


def maximal_segments(weights: np.ndarray) -> list[Segment]:
    """All maximal scoring segments, in order, in time linear in the number of weights."""
    total = np.concatenate(([0.0], np.cumsum(weights)))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, earlier with a lower start
    for i in np.flatnonzero(weights > 0):
        start, end, low, high = int(i), int(i) + 1, total[i], total[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((start, end, low, high, j))
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
    return [Segment(a, b, float(high - low)) for a, b, low, high, _ in found]


def weight_without_repeats(words: list[str], weights: np.ndarray) -> float:
    """The largest weight of any stretch of the words, where each word over zero counts once in a stretch."""
    at = np.flatnonzero(weights > 0).tolist()
    names = [words[i].lower().strip(_EDGES) for i in at]
    if len(set(names)) == len(names):
        return float(weights.sum())
    fall = np.cumsum(np.minimum(weights, 0)).tolist()
    last: dict[str, int] = {}  # where each word stood last, the latest at the end
    best = every = 0.0
    for i, name in zip(at, names):
        if last.pop(name, None) is None:
            every += weights[i]
        last[name] = i
        # The best stretch that ends here begins where some word stood last.
        total = 0.0
        for j in reversed(last.values()):
            lost = fall[j] - fall[i]
            if every - lost <= best + 1e-9:
                break
            total += weights[j]
            best = max(best, total - lost)
    return float(best)


def toxic_segments(text: str, model: ToxicityModel, weights: dict[str, float]) -> tuple[list[Segment], list[str]]:
    words = text.split()
    values = np.fromiter(map(weights.__getitem__, words), np.float64, len(words))
    segments = [s if s.end - s.start == 1 else
                s._replace(weight=weight_without_repeats(words[s.start:s.end], values[s.start:s.end]))
                for s in maximal_segments(values)]
    return segments, words


def _count_stems(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(frame["text"], frame["label"]):
            words = {w.strip(_EDGES) for w in text.lower().split()} - {""}
            counts[label].update({w[:n] for w in words for n in STEMS if len(w) >= n} | {w + " " for w in words})
        yield pd.DataFrame([(s, counts[1][s], counts[0][s]) for s in counts[0].keys() | counts[1].keys()],
                           columns=["stem", "toxic", "clean"])


def _lexicon(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Weights over the drift from (stem, toxic, clean) rows; a whole word ends in a space."""
    base = toxic / (toxic + clean)
    share, out = {}, {}
    rows = sorted(zip(counts["stem"], counts["toxic"], counts["clean"]), key=lambda r: (len(r[0].rstrip()), r[0][-1] == " "))
    for stem, a, b in rows:
        whole = stem.rstrip()
        shorter = whole[:min(len(whole), STEMS[-1])] if stem != whole else whole[:-1]
        prior = share.get(shorter, base)
        share[stem] = p = (a + PRIOR * prior) / (a + b + PRIOR + 1)
        out[stem] = math.log(p / (1 - p) / (base / (1 - base))) - DRIFT
    return out


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fits on rows of text and label (1 toxic, 0 clean).  Without both labels every score is near 0."""
    rows = stored(labelled.where("label in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"),
                                                          F.col("label").cast("int").alias("label")), "toxic-labels")
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, middle=math.inf)
    counts = rows.mapInPandas(_count_stems, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # How unlikely so many toxic documents are among all with the stem (relative entropy times their number).
    n, base = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    p = F.col("toxic") / n
    unlikely = n * (p * F.log(p / base) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - base))).otherwise(0.0))
    counts = counts.where((F.col("toxic") > n * base) & (unlikely > LEAST_SURPRISE)).orderBy(
        F.desc(unlikely), "stem").limit(MAX_LEXICON)
    model = ToxicityModel(_lexicon(counts.toPandas(), toxic, clean))
    best = rows.mapInPandas(_best_segments(model), "label int, n_words long, best double, total double").toPandas()
    quiet = best[(best["label"] == 0) & (best["best"] > 0)]
    if len(quiet) > 1:
        # Gumbel by moments: the spread gives the decay, the mean gives the rate.
        decay = min(math.pi / math.sqrt(6) / max(float(quiet["best"].std()), 1e-3), 2.0)
        centre = float((decay * quiet["best"] - np.log(quiet["n_words"])).mean()) - np.euler_gamma
        model = model._replace(decay=decay, rate=math.exp(centre) * len(quiet) / clean)
    else:
        model = model._replace(rate=1 / clean)
    totals = rows.mapInPandas(_best_segments(model), "label int, n_words long, best double, total double").toPandas()
    middle, slope = _logistic(totals["total"].to_numpy(), totals["label"].to_numpy())
    return model._replace(middle=middle, slope=slope)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Middle and slope of the curve: the cut with the least costly errors, and a slope by the spread of the totals."""
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    errors = MISS_COST * np.concatenate(([0], np.cumsum(y))) + (y == 0).sum() - np.concatenate(([0], np.cumsum(y == 0)))
    cuts = np.flatnonzero(np.concatenate(([True], x[1:] > x[:-1], [True])))
    least = cuts[errors[cuts] == errors[cuts].min()]
    cut = least[len(least) // 2]
    low, high = x[max(cut - 1, 0)], x[min(cut, len(x) - 1)]
    return float((low + high) / 2 if high > low else high + 1), 4 / max(float(x[y == 1].std()), 0.1)


def _best_segments(model: ToxicityModel):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = _Weights(model)
        for frame in frames:
            out = []
            for text, label in zip(frame["text"], frame["label"]):
                segments, words = toxic_segments(text, model, weights)
                best = max((s.weight for s in segments), default=0.0)
                out.append((label, len(words), best, model.total(segments, words)))
            yield pd.DataFrame(out, columns=["label", "n_words", "best", "total"])
    return run


def _score(model: ToxicityModel):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = _Weights(model)
        for frame in frames:
            scores, passages = [], []
            for text in frame["text"]:
                segments, words = toxic_segments(text, model, weights)
                scores.append(model.score(model.total(segments, words)))
                passages.append([(s.start, s.end, s.weight) for s in segments if model.surprise(s, len(words)) > 0])
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "text_key": frame["text_key"],
                                "score": scores, "passages": passages})
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Scores every whole text of ``docs`` with a model fitted on those that ``labels`` (doc_id, label) names.

    About ``max_training_docs`` labelled documents, chosen by a hash, serve for the fit.
    Returns one row per row of ``docs``: doc_id, text_key, score (0 to 1, higher is more
    toxic) and passages, the significant segments as word positions (start, end, weight).
    An empty or null text has none.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = labels.where("label in (0, 1) and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "label").distinct()
    share = max_training_docs / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    model = fit_toxicity(rows.join(known, "doc_id"))
    return rows.withColumn("text_key", F.xxhash64("text")).mapInPandas(
        _score(model), "doc_id long, text_key long, score double, "
                       "passages array<struct<start: long, end: long, weight: double>>")
