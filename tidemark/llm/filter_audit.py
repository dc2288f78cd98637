"""How filters interact: what each would remove, in every order in which they could be applied.

Each document gets a mask of the filters it fails. Under one order it is removed by the first filter that
it fails, so the mask alone decides which of the steps of all orders removes it. A mask therefore maps to
one wide integer, with a field of 64 bits for every step of every order that is 1 where that step removes the
document, and one more field that counts it. Adding these integers over the documents of a part runs all
orders at once; no field can overflow into the next, as a table has fewer than 2 ** 63 rows.

Documents are first counted by part and mask, so what is added per part is at most 32 integers,
each times its count, whatever the part's size.

The filters look at whole texts (null: empty); words are maximal runs without ASCII white space:
    A  under MIN_WORDS words                     B  under half of the words distinct
    C  over 2% of the characters A to Z          D  any of the characters #$%&*|
    E  the same text as a document with a smaller doc_id, whether or not that one is removed
For E a null doc_id is larger than all others, and rows that share text and doc_id do not fail each other.
A null source and an empty one are one part. Of several labels of a document, the greatest value of each kind counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import text_digest

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(ORDERS) * len(FILTERS)
FIELD_BYTES = 8
MIN_WORDS = 200

RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_mask(text: Column) -> Column:
    """The filters A to D that a text fails, as bits from the lowest on."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals.cast("long") > 2 * F.char_length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum(F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails))


@cache
def wide_mask(mask: int) -> int:
    """The steps that remove a document of this mask, one field each, and a last field that counts it."""
    wide = 1 << (8 * FIELD_BYTES * STEPS)
    failed = {name for bit, name in enumerate(FILTERS) if mask >> bit & 1}
    for place, order in enumerate(ORDERS):
        for step, name in enumerate(order):
            if name in failed:
                wide += 1 << (8 * FIELD_BYTES * (place * len(FILTERS) + step))
                break
    return wide


def unpack(total: int) -> tuple[np.ndarray, int]:
    """Removed documents by order and step, and all documents, from a sum of wide integers."""
    fields = np.frombuffer(total.to_bytes(FIELD_BYTES * (STEPS + 1), "little"), "<i8")
    return fields[:-1].reshape(len(ORDERS), len(FILTERS)), int(fields[-1])


def _steps(part: str, counts: list[dict]) -> pa.RecordBatch:
    """A part's result rows from its counts of documents, good and toxic ones by mask."""
    (removed, all_documents), (good, _), (toxic, _) = (
        unpack(sum(wide_mask(c["mask"]) * c[kind] for c in counts)) for kind in ("documents", "good", "toxic"))
    of_filter = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    # A filter removes all that fail it when it comes first, and only what fails nothing else when it comes last.
    fails, alone, shapley = (np.zeros(len(FILTERS), np.int64) for _ in range(3))
    fails[of_filter[:, 0]], alone[of_filter[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(shapley, of_filter, removed)
    columns = [all_documents - np.cumsum(removed, axis=1), removed, fails[of_filter] - removed, alone[of_filter], good, toxic, shapley[of_filter]]
    return pa.record_batch([
        pa.array([part] * STEPS, pa.string()), pa.array(np.repeat(ORDERS, len(FILTERS)).tolist(), pa.string()),
        pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))), *(pa.array(c.reshape(-1)) for c in columns),
    ], names=[field.split()[0] for field in RESULT.split(", ")])


def _all_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _steps(row["part"], row["counts"])


def filter_masks(documents: DataFrame) -> DataFrame:
    """(doc_id, part, mask, copies): the filters that documents fail, rows equal in all of these and in text as one."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_digest(text).alias("text_key"), text_mask(text).alias("mask"))
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).checkpoint()
    first = counted.groupBy("text_key").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("text_key", "first_key")
    is_first = (F.col("text_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    repeated = F.when(F.col("first_key").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return counted.join(first, is_first, "left").select("doc_id", "part", (F.col("mask") + repeated).alias("mask"), "copies")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: documents kept after the step, removed by it, failing its filter
    but removed earlier (redundant), failing only its filter (unique_fails), good and toxic ones that it removes,
    and its filter's removals summed over all orders (shapley)."""
    masks = filter_masks(documents).checkpoint()
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = masks.join(marked.where("good = 1 OR toxic = 1"), "doc_id")
    none = F.lit(0).alias
    counts = masks.select("part", "mask", F.col("copies").alias("documents"), none("good"), none("toxic")).union(
        marked.select("part", "mask", none("documents"), *((F.coalesce(c, F.lit(0)) * F.col("copies")).alias(c) for c in ("good", "toxic"))))
    by_mask = counts.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))
    parts = by_mask.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("counts"))
    return parts.mapInArrow(_all_steps, RESULT)
