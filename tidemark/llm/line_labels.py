"""Document quality from lines labelled good or bad by a linear-chain conditional random field.

Each line is described by shares of symbols, capitals, digits and repeated words in it and in the lines
before and after. The field weighs these and how labels follow one another; the forward-backward
algorithm gives every line its probability of being good. A document's quality is their mean, weighted by
the lines' lengths, and calibrated to the share of good documents.

Only documents carry labels, so their lines inherit them in training. Null texts count as empty; a text
without lines is one empty line. Neither doc_id, language nor source is ever part of a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan

#: Labelled documents that the field learns from at most, those with the smallest hashes of their id.
TRAINING_DOCUMENTS = 6_000
TRAINING_STEPS = 300
GOOD_SCORE = 0.7

_BYTES = np.arange(256)
_KINDS = {
    "symbols": np.isin(_BYTES, list(b"#*$%&|<>{}[]=_~^\\/@+")),
    "exclamations": np.isin(_BYTES, list(b"!?")),
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "stops": np.isin(_BYTES, list(b".,;:")),
}
#: Per line: a constant, each kind of character per word, repeated words, long words and short lines.
LINE_FEATURES = len(_KINDS) + 4


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features per line, each line's length in bytes, and the number of lines per text."""
    start, end, text = textscan.line_spans(data, offsets)
    word_start, word_end, _ = textscan.word_spans(data, offsets)
    from_word, to_word = np.searchsorted(word_start, start), np.searchsorted(word_start, end)
    words = np.maximum(to_word - from_word, 1)

    def per_word(marks: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marks)))
        return (total[high] - total[low]) / words

    hashes = textscan.SpanHashes(data).of(word_start, word_end)
    repeats = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
    own = np.stack([
        np.ones(len(start)),
        *(np.minimum(per_word(kind[data], start, end), 3) for kind in _KINDS.values()),
        per_word(repeats, from_word, to_word),
        np.minimum((end - start) / words, 40) / 10,
        1 / words,
    ], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.hstack((own, before, after)), end - start, textscan.count_by_text(text, len(offsets) - 1)


def chain_marginals(scores: np.ndarray, lines: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each pair of labels in a row.

    `scores` favour good over bad, `follow[i, j]` weighs label j after label i; chains of `lines` lines
    lie one after another and are walked side by side.
    """
    longest_first = np.argsort(-lines, kind="stable")
    begins = (np.cumsum(lines) - lines)[longest_first]
    depth = lines[longest_first]
    steps = int(depth[0]) if len(depth) else 0
    active = np.searchsorted(-depth, -np.arange(steps), "left")
    own = np.stack((np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))), axis=1)
    pair = np.exp(follow)
    forward, backward = own.copy(), np.ones_like(own)
    expected = np.zeros((2, 2))
    for t in range(steps):
        at = begins[:active[t]] + t
        if t:
            forward[at] *= forward[at - 1] @ pair
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        at = begins[:active[t]] + t
        ahead = own[at] * backward[at]
        joint = forward[at - 1][:, :, None] * pair * ahead[:, None, :]
        expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = ahead @ pair.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


def _quality(good: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The length-weighted log-odds of each text's lines being good."""
    text = np.repeat(np.arange(len(lines)), lines)
    share = np.bincount(text, (length + 1) * good) / np.bincount(text, length + 1)
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _climb(gradient, size: int, rate: float, steps: int) -> np.ndarray:
    """Maximise by gradient ascent with a step size of its own for each weight (Adam)."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = gradient(weights)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def fit(texts: pa.Array, good: np.ndarray) -> dict[str, np.ndarray]:
    """Weights of the field and its calibration, from labelled texts. Without labels nothing is learnt."""
    parts = [line_features(*part) for part in textscan.text_slices(texts)]
    if not parts:
        return {"features": np.zeros(3 * LINE_FEATURES), "follow": np.zeros((2, 2)), "scale": np.array([0.0, 0.0])}
    features, length, lines = (np.concatenate(x) for x in zip(*parts))
    label = np.repeat(good, lines).astype(int)
    inner = np.repeat(np.append(0, np.cumsum(lines))[:-1], lines) != np.arange(len(label))
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[:-1][inner[1:]], label[1:][inner[1:]]), 1)

    def field_slope(weights: np.ndarray) -> np.ndarray:
        chance, expected = chain_marginals(features @ weights[4:], lines, weights[:4].reshape(2, 2))
        return np.concatenate(((seen - expected).ravel(), (label - chance) @ features)) / len(label) - 1e-4 * weights

    weights = _climb(field_slope, 4 + features.shape[1], 0.1, TRAINING_STEPS)
    follow, per_feature = weights[:4].reshape(2, 2), weights[4:]
    odds = _quality(chain_marginals(features @ per_feature, lines, follow)[0], length, lines)

    def scale_slope(scale: np.ndarray) -> np.ndarray:
        missing = good - 1 / (1 + np.exp(-np.clip(scale[0] * odds + scale[1], -30, 30)))
        return np.array([missing @ odds, missing.sum()]) / len(odds) - 1e-4 * scale

    return {"features": per_feature, "follow": follow, "scale": _climb(scale_slope, 2, 0.05, TRAINING_STEPS)}


def scored(text: Column, model: dict[str, np.ndarray]) -> Column:
    """The probability, 0 to 1, that each whole text is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in textscan.text_slices(texts):
            features, length, lines = line_features(*part)
            good, _ = chain_marginals(features @ model["features"], lines, model["follow"])
            found.append(1 / (1 + np.exp(-np.clip(model["scale"][0] * _quality(good, length, lines) + model["scale"][1], -30, 30))))
        return pa.array(np.concatenate(found))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Fit the field to a bounded number of labelled documents that are not held out."""
    quality = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = quality.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text", "quality").toArrow()
    return fit(rows["text"].combine_chunks(), rows["quality"].to_numpy() > 0)


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 for a score of GOOD_SCORE or more)."""
    score = scored(F.col("text"), learn(documents, labels))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
