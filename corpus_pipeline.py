"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left, and its result is written
before the next begins, so a stopped run costs one stage at most.  All stages but the last
return documents with the columns of the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.llm.exact_copies import drop_exact_copies
from flowlearn.llm.near_copies import drop_near_copies
from flowlearn.llm.packing import pack_documents
from flowlearn.llm.quality import keep_good
from flowlearn.llm.queries import vocabulary_file
from flowlearn.llm.repeated_passages import drop_repeated_passages
from flowlearn.session import work_dir
from flowlearn.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model, learned from the labelled ones, rejects."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return keep_good(docs, labels)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its runs of five words."""
    return drop_near_copies(docs, shingle=5, percent=80)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of documents that an earlier one has already."""
    return drop_repeated_passages(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens: one row per piece, with its ids."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("repeated passages", fresh_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
