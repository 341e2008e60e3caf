"""Made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string"
# Null, empty, blank, marks alone, a lone word, unusual spaces, letters outside the usual plane and a long run.
ODD_TEXTS = [None, "", "   ", "\n\n", "...", "word", " two  spaces ", "tab\tand\r\nbreaks", "non breaking spaces", "▁ ▁▁word▁",
             "é and é", "İstanbul ǅ ß ﬁ", "漢字かな交じり文。", "👩‍👩‍👧 🏳️‍🌈", "<|endoftext|> <s> </s> <unk>", "don't they'll I'M", "\x00\x1c\x85",
             "a" * 3000, "1234567890 " * 40]


def sentences(rng: random.Random, n: int, words: int = 9) -> str:
    """``n`` sentences of invented words."""
    word = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    return " ".join(" ".join(word() for _ in range(words)).capitalize() + "." for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with more columns, named like those that the operators use themselves."""
    names = "row text_key id key length prefix digest shared removed run n_removed count band set_id score content label features"
    return docs.selectExpr("*", *[f"doc_id * {i} as {name}" for i, name in enumerate(names.split(), 2)])
