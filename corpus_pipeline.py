"""The corpus pipeline: from raw documents to token identifiers, one written table per stage.

Every stage takes (spark, documents, tables_folder) and returns a DataFrame. It reads what the stage
before wrote, so a run that stops can go on from the last finished stage. All but the last return
documents with their own columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, jobs, mixing, near_dedup, quality_rules, tokenize
from tidemark.sources.workspace import checkpoint_dir, table_location


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs, jobs.read(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source and the token identifiers of each document of the mix."""
    return docs.select("doc_id", "source", tokenize.encoded(F.col("text"), jobs.vocabulary_path()).alias("tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the last stage's table is the result."""
    docs = jobs.read(spark, folder, "documents")
    written = f"{table_location(spark, 'corpus')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
