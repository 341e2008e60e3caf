"""Quality and toxicity scores: accuracy on made-up documents that the models haven't seen, and odd tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from text_rows import ODD_TEXTS, SCHEMA, documents, sentences, with_clashing_columns

from flowlearn.llm.quality import FEATURES, features, keep_good, score_quality
from flowlearn.llm.toxicity import ToxicityModel, maximal_segments, score_toxicity, toxic_segments, weight_without_repeats

LABELS = "doc_id long, label int"
# Made up for the test: words that only the toxic documents use.
INSULTS = ["zorgface", "grubling", "snivelwort", "muckbrain", "dreckhead"]


def _mixed(kind: str, n: int = 300) -> tuple[list[str], list[int]]:
    rng = random.Random(12)
    texts, labels = [], []
    for i in range(n):
        text = sentences(rng, rng.randint(2, 20))
        if kind == "quality" and i % 3 == 0:
            words = [rng.choice(["BUY", "click", "$$$", "win!!!", "0000", "here>>>"]) for _ in range(rng.randint(10, 90))]
            text = " ".join(words)
        elif kind == "toxic" and i % 5 == 0:
            words = text.split()
            at = rng.randrange(len(words))
            words[at:at] = rng.sample(INSULTS, 4)
            text = " ".join(words)
        texts.append(text)
        labels.append(int(i % 3 > 0) if kind == "quality" else int(i % 5 == 0))
    return texts, labels


@pytest.mark.parametrize(("kind", "score"), [("quality", score_quality), ("toxic", score_toxicity)])
def test_unseen_documents_are_told_apart(spark, kind, score):
    texts, labels = _mixed(kind)
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 2], LABELS)
    found = {r["doc_id"]: r["score"] for r in score(documents(spark, texts), known).collect()}
    right = [(found[i] >= 0.5) == bool(y) for i, y in enumerate(labels) if i % 2 == 0]
    assert len(found) == len(texts) and np.mean(right) >= 0.95


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_odd_rows_get_a_score(spark, score):
    texts, labels = _mixed("toxic", 60)
    docs = documents(spark, [*texts, *ODD_TEXTS]).union(spark.createDataFrame([(None, "text"), (3, texts[3])], SCHEMA))
    known = spark.createDataFrame([*enumerate(labels), (1, None), (None, 1), (3, labels[3])], LABELS)
    found = score(with_clashing_columns(docs), known).collect()
    assert len(found) == docs.count() and all(0 <= r["score"] <= 1 for r in found)
    assert score(docs.limit(0), known).count() == 0
    assert score(docs, known.limit(0)).count() == docs.count()


def test_only_bad_documents_go(spark):
    texts, labels = _mixed("quality", 120)
    docs = with_clashing_columns(documents(spark, texts))
    left = keep_good(docs, spark.createDataFrame(list(enumerate(labels)), LABELS))
    assert left.dtypes == docs.dtypes
    assert {r["doc_id"] for r in left.collect()} == {i for i, y in enumerate(labels) if y}


def test_features_are_finite_and_count_repetition():
    found = features(pa.array([*ODD_TEXTS, "again " * 50], pa.string()))
    assert np.isfinite(found).all() and not found[0].any()
    assert found[-1, FEATURES.index("repeated_words")] > 0.8


def test_segments_match_the_recursive_definition():
    """The best segment is maximal, and so are those of the stretches left and right of it."""
    def search(weights, start):
        best = max(((sum(weights[a:b]), a - b, a, b) for a in range(len(weights)) for b in range(a + 1, len(weights) + 1)),
                   default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        # The longest among equals would take in a stretch that adds nothing, so the shortest is chosen.
        return search(weights[:a], start) + [(start + a, start + b, best[0])] + search(weights[b:], start + b)

    rng = random.Random(2)
    for _ in range(200):
        # Distinct powers keep any two sums apart.
        weights = [rng.choice([-1, 1]) * rng.random() for _ in range(rng.randint(0, 14))]
        found = maximal_segments(np.array(weights))
        want = search(weights, 0)
        assert [(s.start, s.end) for s in found] == [w[:2] for w in want]
        assert np.allclose([s.weight for s in found], [w[2] for w in want])


def test_passages_name_the_toxic_words(spark):
    texts, labels = _mixed("toxic")
    found = score_toxicity(documents(spark, texts), spark.createDataFrame(list(enumerate(labels)), LABELS)).collect()
    for r in found:
        if labels[r["doc_id"]]:
            words = texts[r["doc_id"]].split()
            assert any(set(words[p["start"]:p["end"]]) & set(INSULTS) for p in r["passages"])


def test_a_passage_is_found_whatever_stood_before_it():
    weights = dict.fromkeys(INSULTS, 2.0)
    model = ToxicityModel({f"{word} ": weight for word, weight in weights.items()})
    known = {**weights, "calm": -1.0}
    calm, insults = ["calm"] * 20, " ".join(INSULTS).split()
    # Each insult alone, then all of them together, twice.
    words = [w for insult in insults for w in [insult, *calm]] + insults + calm + insults
    segments, found = toxic_segments(" ".join(words), model, known)
    assert found == words
    assert [tuple(s) for s in segments[-2:]] == [(105, 110, 10.0), (130, 135, 10.0)]
    assert [s.weight for s in segments[:-2]] == [2.0] * 5
    assert model.total(segments, words) > model.total(segments[:-1], words) > 0


def test_repeats_inside_a_segment_count_once():
    def plain(words, weights):
        return max(sum({w: x for w, x in zip(words[a:b], weights[a:b]) if x > 0}.values()) +
                   sum(x for x in weights[a:b] if x < 0) for a in range(len(words)) for b in range(a + 1, len(words) + 1))

    rng = random.Random(7)
    value = {"a": 2.0, "b": 1.5, "c": 0.5, "d": 3.0, "-": -1.0}
    for _ in range(300):
        words = ["a", *rng.choices("abcd---", k=rng.randint(0, 14)), "b"]
        weights = np.array([value[w] for w in words])
        if [(s.start, s.end) for s in maximal_segments(weights)] == [(0, len(words))]:
            assert weight_without_repeats(words, weights) == pytest.approx(plain(words, weights))
