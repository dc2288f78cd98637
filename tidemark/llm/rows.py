"""Taking rows out of a documents table by identifier and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many row keys are sent to every task, so that whole documents need not move to be looked up.
BROADCAST_KEYS = 200_000


def known_to_all(keys: DataFrame, rows: int) -> DataFrame:
    """The keys to join with, sent to every task if they are few."""
    return F.broadcast(keys) if rows <= BROADCAST_KEYS else keys


def keep_once(documents: DataFrame, verdicts: DataFrame, text_key: Column) -> DataFrame:
    """The documents, with all their columns, that `verdicts` keeps, each once.

    `verdicts` has a row (doc_id, text_key, kept) per document. The key tells apart texts that share a
    doc_id; a null doc_id equals itself. Of rows equal in both, which may differ in other columns, the one
    with the lowest hash stays. Only documents that are dropped or repeated are looked up.
    """
    whole = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), text_key.alias("own_key"))
    special = (
        verdicts.toDF("of_id", "of_key", "kept").groupBy("of_id", "of_key")
        .agg(F.first("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1").checkpoint()
    )
    same = F.col("own_id").eqNullSafe(F.col("of_id")) & (F.col("own_key") == F.col("of_key"))
    count, kept = special.agg(F.count("*"), F.count_if("kept")).first()
    others = whole.join(known_to_all(special, count), same, "left_anti").select("document.*")
    if not kept:
        return others
    once = whole.join(known_to_all(special.where("kept"), kept), same, "left_semi").groupBy("own_id", "own_key").agg(
        F.min_by("document", F.xxhash64(F.to_json("document"))).alias("document"))
    return others.union(once.select("document.*"))


def text_digest(text: Column) -> Column:
    """The first 128 bits of a text's SHA-256, to tell texts apart."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
