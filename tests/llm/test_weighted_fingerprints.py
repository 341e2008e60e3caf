"""Fingerprints against the similarity that they estimate, counted word by word."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F
from text_rows import ODD_TEXTS, documents, sentences, with_clashing_columns

from flowlearn.llm.weighted_fingerprints import likeness, with_fingerprint


def _similarity(one: str, other: str) -> float:
    a, b = Counter(one.split()), Counter(other.split())
    return (a & b).total() / (a | b).total()


def _estimates(spark, pairs: list[tuple]) -> list[float]:
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, one string, other string")
    rows = with_fingerprint(with_fingerprint(rows, "one", "a"), "other", "b")
    return [r["near"] for r in rows.select("i", likeness(F.col("a"), F.col("b")).alias("near")).orderBy("i").collect()]


def test_estimates_follow_weighted_similarity(spark):
    rng, pairs = random.Random(3), []
    common = sentences(rng, 3).split()
    for share in (0.1, 0.3, 0.5, 0.7, 0.9):
        for words in (8, 60, 600):
            for _ in range(12):
                base = [rng.choice(common) if rng.random() < 0.5 else f"w{rng.random()}" for _ in range(words)]
                kept = [w for w in base if rng.random() < share]
                pairs.append((" ".join(base), " ".join(kept + [f"v{rng.random()}" for _ in range(words - len(kept))])))
    errors = [e - _similarity(*p) for e, p in zip(_estimates(spark, pairs), pairs)]
    for length in range(3):
        some = [e for i, e in enumerate(errors) if i // 12 % 3 == length]
        assert abs(sum(some) / len(some)) < 0.04, length
        assert (sum(e * e for e in some) / len(some)) ** 0.5 < (0.1, 0.08, 0.07)[length]


def test_word_order_and_spaces_do_not_count(spark):
    long = "again " * 50_000 + "end"
    assert _estimates(spark, [("a b b c", "b  c\na b"), ("", None), (" \n", ""), ("", "a"), ("a", "b"), (long, long + " ")]) == [
        1.0, 1.0, 1.0, 0.0, 0.0, 1.0]


def test_odd_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(documents(spark, ODD_TEXTS * 2)).withColumn("fingerprint", F.lit("old"))
    found = with_fingerprint(docs.withColumn("words", F.lit(1)).withColumn("ends", F.lit(2)), "text").collect()
    assert len(found) == 2 * len(ODD_TEXTS) and {len(r["fingerprint"]) for r in found} == {384}
    by_text = {}
    for r in found:
        assert by_text.setdefault(r["text"], r["fingerprint"]) == r["fingerprint"] and r["words"] == 1
    assert with_fingerprint(documents(spark, []), "text").count() == 0
