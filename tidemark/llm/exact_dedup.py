"""Exact de-duplication by merging sorted runs of text digests up a tree.

Every partition of the documents becomes a run: one entry per distinct text, sorted by digest, with the
identifier that stays and the number of copies. Runs then merge in rounds, RUNS_MERGED at a time, until one
is left; entries that meet become one. The entries of repeated texts travel back down the same tree. So a
text with billions of copies is thinned in every round, and no task ever receives more of its copies than
one partition held. All work is built-in DataFrame expressions.

An entry is known by the text's SHA-256, verified by its length and a second, unrelated hash: texts that
differ in any of the three never merge. A null text counts as empty, and nothing else is normalised. Of equal
texts the row with the largest doc_id stays. Rows that repeat a doc_id with the same text are one document
delivered twice: they get the same verdict, and drop_copies lets one of them through. A null doc_id stays only
if its text has no other. An empty table has no rows in the result either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import keep_once

#: Runs merged into one per round.
RUNS_MERGED = 64

ENTRY = ["digest", "n_bytes", "second_hash"]


def _merge(runs: DataFrame) -> DataFrame:
    """One entry per text and run: the largest identifier and the copies below it.

    The identifier is compared inside a struct, where null is the smallest. Spark aggregates structs by
    sorting: each task sorts its entries, and the sorted runs are merged where equal neighbours meet.
    """
    largest = F.max(F.struct("keep_id"))["keep_id"]
    return runs.groupBy(*ENTRY, "run").agg(largest.alias("keep_id"), F.sum("copies").alias("copies"))


def copy_groups(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id (the row that stays), group_size, kept and text_sha256.

    Digests are written once, so that a row stays in its run when a lost executor's work is repeated.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = documents.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("second_hash"),
        F.spark_partition_id().alias("run"),
    ).checkpoint()
    above = F.floor(F.col("run") / RUNS_MERGED).cast("int")
    levels = [_merge(digests.select(*ENTRY, "run", F.col("doc_id").alias("keep_id"), F.lit(1).alias("copies")))]
    last_run = digests.agg(F.max("run")).first()[0] or 0
    while last_run:
        levels.append(_merge(levels[-1].withColumn("run", above)))
        last_run //= RUNS_MERGED
    repeated = levels.pop().where("copies > 1")
    while levels:
        below = levels.pop().select(*ENTRY, F.col("run").alias("lower"), above.alias("run"))
        repeated = below.join(repeated, [*ENTRY, "run"]).select(*ENTRY, F.col("lower").alias("run"), "keep_id", "copies")
    alone = F.col("copies").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(repeated, [*ENTRY, "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """Exactly one document of each text, with all its columns."""
    verdicts = copy_groups(documents.select("doc_id", "text")).select("doc_id", "text_sha256", "kept")
    return keep_once(documents, verdicts, F.sha2(F.coalesce("text", F.lit("")), 256))


#: copy_groups as one SQL statement over a table `documents`.
COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
