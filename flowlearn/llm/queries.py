"""The text operators applied to whole tables.

Each function takes a session and the folder that holds the Parquet tables ``documents``,
``labels``, ``pages`` and ``embeddings``, and returns one result for every row of its table.
Vocabulary files lie in the folder ``tokenizers``, by default the one that the environment
variable TOKENIZER_DIR names; every executor must be able to read it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlearn.llm.exact_copies import exact_copies
from flowlearn.llm.near_copies import near_copies
from flowlearn.llm.nearest import nearest
from flowlearn.llm.packing import pack_documents
from flowlearn.llm.page_text import extract_main_text
from flowlearn.llm.piece_bpe import encode_pieces
from flowlearn.llm.quality import score_quality
from flowlearn.llm.repeated_passages import remove_repeated_passages
from flowlearn.llm.token_counts import token_counts
from flowlearn.llm.toxicity import score_toxicity
from flowlearn.session import work_dir
from flowlearn.sources.tables import read_table

TOKEN_LIMIT = 1024


def vocabulary_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its doc_id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from 0 to 1, learned on two thirds of the labelled ones."""
    fold = held_out(3, 1)
    labels = read_table(spark, data_dir, "labels").where(~fold).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a similarity of 0.8 or more over runs of four words."""
    groups = near_copies(read_table(spark, data_dir, "documents"), shingle=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None,
                          cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over TOKEN_LIMIT.

    Without ``cache_path`` the run starts with an empty cache of its own.
    """
    counts = token_counts(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json", tokenizers),
                          cache_path or os.path.join(work_dir(spark, "token-cache"), "counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document from 0 to 1 with its toxic passages, learned on four fifths of the labelled ones."""
    fold = held_out(5, 0)
    labels = read_table(spark, data_dir, "labels").where(~fold).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "passages")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth vector by inner product."""
    return nearest(read_table(spark, data_dir, "embeddings"), every=20, k=20)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, which of them stays, and a digest of every text."""
    copies = exact_copies(read_table(spark, data_dir, "documents"), all_digests=True)
    return copies.withColumnRenamed("digest", "text_sha256")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier one has, and how many sentences went."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("row.doc_id", "text", "n_sentences", "n_removed")


def piece_encodings(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text that they decode to."""
    pieces = encode_pieces(read_table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model", tokenizers))
    return pieces.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each part of each document lies in the training sequences of 2,048 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json", tokenizers))
    return pieces.drop("ids")
