"""Toxic documents by logistic regression over hashed word n-grams and skip-grams (FTRL-proximal).

A text's features are its words, the beginnings of its words and its pairs of words at most MAX_GAP places
apart, case and punctuation aside, each hashed to one of 2 ** FEATURE_BITS numbers and present or not.
Beginnings let a weight reach the inflected and compound forms that training has not seen. Follow-the-regularised-leader
gives every feature a learning rate of its own and an L1 penalty that leaves most weights at zero, so what
the tasks receive is a short list of numbers and weights.

The score covers every whole text. Null texts count as empty; a text without words gets the score that the
bias alone gives. Neither doc_id, language nor source is ever part of a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import textscan

FEATURE_BITS = 20
MAX_GAP = 2
#: Lengths in bytes of the beginnings of longer words that are features too.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Labelled documents learnt from at most, those with the smallest hashes of their id, and the features
#: (4 bytes each) that they may have in all; both bound what the driver receives.
TRAINING_DOCUMENTS = 8_000
TRAINING_FEATURES = 25_000_000
EPOCHS = 8
TOXIC_SCORE = 0.7

ALPHA, BETA, L1, L2 = 10.0, 1.0, 4.0, 0.1

_BYTES = np.arange(256)
_IN_WORD = (_BYTES >= 128) | np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789'"))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts and the text each belongs to, repeats included."""
    start, end = textscan.runs(_IN_WORD[data], offsets)
    text = textscan.owners(start, offsets)
    spans = textscan.SpanHashes(_LOWER[data])
    words = spans.of(start, end)
    hashes, owner = [words], [text]
    for size in BEGINNINGS:
        longer = np.flatnonzero(end - start > size)
        hashes.append(textscan.mix(spans.of(start[longer], start[longer] + size) + _STEP))
        owner.append(text[longer])
    for gap in range(1, MAX_GAP + 1):
        same = np.flatnonzero(text[gap:] == text[:-gap])
        hashes.append(textscan.mix((words[same] + np.uint64(gap)) * _STEP + words[same + gap]))
        owner.append(text[same])
    return (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owner)


def _once(features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per text, in order of the texts."""
    keys = np.unique((owner << FEATURE_BITS) | features)
    return keys & ((1 << FEATURE_BITS) - 1), keys >> FEATURE_BITS


def features(text: Column) -> Column:
    """The sorted feature numbers of each whole text."""

    @F.arrow_udf("array<int>")
    def numbered(texts: pa.Array) -> pa.Array:
        sizes, flat = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        for data, offsets in textscan.text_slices(texts):
            found, owner = _once(*text_features(data, offsets))
            flat.append(found.astype(np.int32))
            sizes.append(textscan.count_by_text(owner, len(offsets) - 1))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(flat)))

    return numbered(text)


def _chance(odds: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(odds, -35, 35)))


def fit(examples: list[np.ndarray], toxic: np.ndarray) -> dict[str, np.ndarray]:
    """The features with a weight, their weights and the bias (number -1), from examples of feature numbers."""
    size = 1 << FEATURE_BITS
    pull, squares = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, L1)
    penalty[-1] = 0  # the bias is not drawn to zero

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - penalty[at], 0)
        return -shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    examples = [np.append(e, size) for e in examples]
    order = np.random.default_rng(7)
    for _ in range(EPOCHS if len(examples) else 0):
        for n in order.permutation(len(examples)):
            at = examples[n]
            now = weights(at)
            slope = _chance(now.sum()) - toxic[n]
            before = squares[at]
            squares[at] = before + slope**2
            pull[at] += slope - (np.sqrt(before + slope**2) - np.sqrt(before)) / ALPHA * now
    every = weights(slice(None))
    kept = np.flatnonzero(every[:-1])
    return {"features": kept.astype(np.int32), "weights": every[kept].astype(np.float32), "bias": every[-1]}


def scored(text: Column, model: dict[str, np.ndarray]) -> Column:
    """The probability, 0 to 1, that each whole text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[model["features"]] = model["weights"]
        found = [np.zeros(0)]
        for data, offsets in textscan.text_slices(texts):
            feature, owner = text_features(data, offsets)
            heavy = np.flatnonzero(table[feature])
            feature, owner = _once(feature[heavy], owner[heavy])
            found.append(_chance(np.bincount(owner, table[feature], len(offsets) - 1) + model["bias"]))
        return pa.array(np.concatenate(found))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Fit to a bounded number of labelled documents that are not held out.

    A document with several labels is toxic if one of them says so; null labels teach nothing.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    place = F.xxhash64("doc_id")
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(place, "doc_id").limit(TRAINING_DOCUMENTS)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        place.alias("place"), "toxic", features(F.col("text")).alias("features"))
    sample = sample.orderBy("place", "features").limit(TRAINING_DOCUMENTS)
    so_far = F.sum(F.size("features")).over(Window.orderBy("place", "features").rowsBetween(Window.unboundedPreceding, 0))
    rows = sample.withColumn("so_far", so_far).where(F.col("so_far") <= TRAINING_FEATURES).select("features", "toxic").toArrow()
    examples = [e.values.to_numpy() for e in rows["features"]]
    return fit(examples, rows["toxic"].to_numpy() > 0)


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 for a score of TOXIC_SCORE or more)."""
    score = scored(F.col("text"), learn(documents, labels))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
