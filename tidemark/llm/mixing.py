"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words. A document's expected number of copies is its source's
target divided by the source's words; whole copies are certain, and the fraction is an inclusion
probability. Probabilities are then moved, a few documents at a time, along directions that change
neither the expected words nor the expected documents, until each reaches 0 or 1. This runs in blocks
of bounded size: each block leaves at most two open documents, which meet in the next round's blocks,
until a source has one block. There a dozen documents of all lengths are held back and rounded at the end,
together with the two still open, to the choice that comes nearest to the expected words.

Null texts have no words and null sources form one source, last in order. Every choice follows from a
hash of doc_id, source and text and a number among the rows equal in all three, so reruns agree. Each row
is sampled as a document of its own, whether its doc_id is repeated or null.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_PERCENT = 150
MAX_COPIES = 2
BLOCK_DOCUMENTS = 2_000
#: Documents of a source's last block that are held back for rounding; 2 ** (LANDING + 2) choices are compared.
LANDING = 12

_UNDECIDED = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _numbered(documents: DataFrame, *columns: Column) -> DataFrame:
    """The columns, with row_key, a hash of doc_id, source and text, and each row's number from 1 among those of its key."""
    keyed = documents.select(*columns, F.xxhash64("doc_id", "source", "text").alias("row_key"))
    return keyed.withColumn("number", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: source_size, documents and target, from rows (source, size).

    Sources in code-point order (null last) weigh SOURCE_WEIGHTS in turn and share TOTAL_PERCENT of all
    words; no target exceeds MAX_COPIES times its source's words, and what that cuts off is shared again
    by weight. The shares are the common level at which the capped targets add up to the total, found
    by ordering sources by the level at which each meets its cap. The windows see one row per source.
    """
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in SOURCE_WEIGHTS))
    cap = F.lit(float(MAX_COPIES)) * F.col("source_size")
    reached = Window.orderBy("cap_level", "place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumn("place", place)
        .withColumn("weight", F.get(weights, F.pmod("place", F.lit(len(SOURCE_WEIGHTS))).cast("int")))
        .withColumn("cap_level", cap / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * TOTAL_PERCENT / 100)
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum(cap).over(reached), F.lit(0.0)))
                    / (F.col("all_weights") - F.coalesce(F.sum("weight").over(reached), F.lit(0.0))))
        # The first source (in this order) that stays below its cap sets the level of all after it.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("cap_level"), F.struct("cap_level", "place", "level")))
                    .over(everything)["level"])
        .select("source", "source_size", "documents",
                F.least(cap, F.coalesce(F.col("weight") * F.col("level"), cap)).alias("target"))
    )


def settle(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray, last: bool) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and the expected size; at most two stay open.

    Three open documents always allow such a move: along (b - c, c - a, a - b) for sizes a, b and c. The
    draws (0 to 1, one per document) choose between its two directions so that every document is taken
    with the chance it began with. If `last`, LANDING documents, evenly spread over the rows, are held back;
    these and the two that stay open are rounded to the nearest expected size. A document too many or too few
    weighs as much as a hundredth of a document's mean size.
    """
    chances = chances.astype(float)
    held = np.unique(np.linspace(0, len(sizes) - 1, LANDING).round().astype(int)) if last and len(sizes) else np.array([], int)
    open_rows: list[int] = []
    for row in np.setdiff1d(np.arange(len(sizes)), held):
        if _UNDECIDED < chances[row] < 1 - _UNDECIDED:
            open_rows.append(row)
        if len(open_rows) < 3:
            continue
        a, b, c = (float(sizes[i]) for i in open_rows)
        step = [b - c, c - a, a - b] if a != b or b != c else [1.0, -1.0, 0.0]
        values = [float(chances[i]) for i in open_rows]
        ahead = min((1 - p) / s if s > 0 else -p / s for p, s in zip(values, step) if s)
        behind = min(p / s if s > 0 else (p - 1) / s for p, s in zip(values, step) if s)
        far = ahead if draws[row] * (ahead + behind) < behind else -behind
        for i, p, s in zip(open_rows, values, step):
            moved = p + far * s
            chances[i] = 0.0 if moved < _UNDECIDED else 1.0 if moved > 1 - _UNDECIDED else moved
        open_rows = [i for i in open_rows if 0 < chances[i] < 1]
    landing = np.array([*open_rows, *(i for i in held if _UNDECIDED < chances[i] < 1 - _UNDECIDED)], int)
    if last and len(landing):
        choices = np.arange(2 ** len(landing))[:, None] >> np.arange(len(landing)) & 1
        words_off = np.abs((choices - chances[landing]) @ sizes[landing].astype(float))
        documents_off = np.abs((choices - chances[landing]).sum(axis=1))
        chances[landing] = choices[np.argmin(words_off + documents_off * sizes.mean() / 100)]
    return np.where(chances < _UNDECIDED, 0.0, np.where(chances > 1 - _UNDECIDED, 1.0, chances))


def _settle_blocks(rows: DataFrame, last: bool) -> DataFrame:
    def one_block(block: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that the ones left open at the end are small.
        block = block.sort_values(["size", "place"], ascending=False, kind="stable", ignore_index=True)
        draws = np.random.default_rng(int(block["place"].iloc[0]) % 2**63).random(len(block))
        block["chance"] = settle(block["size"].to_numpy(), block["chance"].to_numpy(), draws, last)
        return block

    return rows.groupBy("source", "block").applyInPandas(one_block, rows.schema)


def sample_copies(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, row_key, size, source_size, target and copies (0 to MAX_COPIES times taken)."""
    # As text, since pandas would turn whole numbers beside a null into floating-point ones.
    doc_id = F.col("doc_id").cast("string").alias("doc_id")
    sizes = _numbered(documents, doc_id, F.col("source"), word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes).checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    few = targets.count() <= 100_000
    known = F.broadcast(targets) if few else targets
    rows = sizes.join(known.withColumnRenamed("source", "known"), F.col("source").eqNullSafe(F.col("known"))).select(
        "doc_id", "row_key", "source", "size", F.xxhash64("row_key", "number").alias("place"),
        F.floor(ratio).cast("double").alias("whole"), (ratio - F.floor(ratio)).alias("chance"),
        F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"), "source_size", "target")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    settled = []
    while True:
        last = largest <= BLOCK_DOCUMENTS
        rows = _settle_blocks(rows.withColumn("block", F.pmod("place", "blocks")), last).drop("block").checkpoint()
        if last:
            break
        # Each block leaves two open documents at most; they meet in the next round.
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(rows.where(~is_open))
        rows = rows.where(is_open).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK_DOCUMENTS))
        largest = 2 * -(-largest // BLOCK_DOCUMENTS)
    for part in settled:
        rows = rows.unionByName(part)
    return rows.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), "row_key", "size", "source_size", "target",
                       (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def mix(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken (words taken, repeats counted)."""
    return sample_copies(documents).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns."""
    copies = sample_copies(documents).groupBy("row_key").agg(F.sort_array(F.collect_list("copies")).alias("copies"))
    return (
        _numbered(documents, F.struct("*").alias("document")).join(copies, "row_key")
        .select("document", F.get("copies", F.col("number") - 1).cast("int").alias("taken")).where("taken > 0")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("taken"))))
        .select("document.*")
    )
