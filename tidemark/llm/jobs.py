"""The corpus operators applied to the tables of a folder, each over all rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    exact_dedup, filter_audit, line_dedup, line_labels, main_text, mixing, near_dedup, quality_rules, repeats, tokenize, toxicity, whitening,
)
from tidemark.sources.workspace import checkpoint_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary of 50,257 identifiers in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document repeat an earlier line, up to one word."""
    return line_dedup.repeated_lines(read(spark, folder, "documents")).drop("document")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(read(spark, folder, "documents"), read(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of all with the same text."""
    return exact_dedup.copy_groups(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learnt from the labelled documents that are not held out."""
    return line_labels.document_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near-duplicates and whether it is the one that stays."""
    return near_dedup.near_groups(read(spark, folder, "documents")).drop("text_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the byte strings that occur elsewhere too."""
    return repeats.remove_repeats(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in code points."""
    pages = read(spark, folder, "pages")
    return pages.select("page_id", "url", main_text.extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and digests of its tokens and of the text they decode to."""
    documents = read(spark, folder, "documents")
    digests = tokenize.round_trip_digests(F.col("text"), vocabulary_path())
    return documents.select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes from each document."""
    return mixing.mix(read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes per source, at every step of every order of applying them."""
    return filter_audit.audit(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learnt from the labelled documents that are not held out."""
    return toxicity.document_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened coordinates along the leading components of all distinct embeddings."""
    return whitening.whiten(read(spark, folder, "embeddings"))
