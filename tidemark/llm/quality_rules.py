"""Quality rules whose cutoffs are chosen so that they rarely reject good documents.

Fixed base rules reject very short texts and texts that mostly repeat themselves. Beyond them, each
signal (for example symbols per word) gets a cutoff per stratum, the document's language. Cutoffs
come from labelled documents: one half of them tells how many bad documents a cutoff would catch; on
the other half, the holdout, an exact binomial test must show that the cutoff rejects at most a given
share of good documents. Cutoffs are tested from lenient to strict and testing stops at the first
failure, so one signal in one stratum needs no correction for its many cutoffs; the error probability
is divided among signals and strata. A stratum with too few labels gets no cutoff and loses nothing.

Null texts count as empty, null languages form a stratum of their own, and labels that are null or
lack a document are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan

SYMBOLS = b"#*$%&|<>"
EXCLAMATIONS = b"!?"
REPEAT_WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Cutoffs tried for every signal, in hundredths: a document is rejected above the cutoff.
CUTOFFS = list(range(100, 0, -1))

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations"]
MEASURES_TYPE = "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">"

#: Each signal as a share of the document's words, in hundredths.
SIGNALS = {
    "symbols": ("n_symbols", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

#: Losing one share of the good documents weighs as much as missing ten such shares of the bad ones.
GOOD_WEIGHT = 10

_WORD_CHARACTER = ~textscan.WHITE_SPACE & ((np.arange(256) & 0xC0) != 0x80)
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_EXCLAMATION = np.isin(np.arange(256), list(EXCLAMATIONS))


def _measure_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    texts = len(offsets) - 1

    def count(kind: np.ndarray) -> np.ndarray:
        found = np.concatenate(([0], np.cumsum(kind[data])))
        return found[offsets[1:]] - found[offsets[:-1]]

    hashes = textscan.SpanHashes(data)
    starts, ends, text = textscan.word_spans(data, offsets)
    windows, at = textscan.window_hashes(hashes.of(starts, ends), text, REPEAT_WINDOW_WORDS)
    repeated = np.zeros(len(starts) + 1, np.int64)
    again = at[_recurs(windows, text[at])]
    np.add.at(repeated, again, 1)
    np.add.at(repeated, again + REPEAT_WINDOW_WORDS, -1)
    covered = np.cumsum(repeated[:-1]) > 0

    line_start, line_end, line_text = textscan.line_spans(data, offsets)
    words_before = np.searchsorted(starts, line_end) - np.searchsorted(starts, line_start)
    wordy = np.flatnonzero(words_before > 0)
    lines = _within(hashes.of(line_start[wordy], line_end[wordy]), line_text[wordy])
    _, first = np.unique(lines, return_index=True)
    duplicate = np.ones(len(wordy), bool)
    duplicate[first] = False
    return [
        textscan.count_by_text(text, texts),
        count(_WORD_CHARACTER),
        count(_SYMBOL),
        textscan.count_by_text(line_text[wordy[duplicate]], texts),
        textscan.count_by_text(text[covered], texts),
        count(_EXCLAMATION),
    ]


def _within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return textscan.mix(hashes + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _recurs(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which of the hashes occur twice or more in their text."""
    _, place, times = np.unique(_within(hashes, text), return_inverse=True, return_counts=True)
    return times[place] > 1


def measures(text: Column) -> Column:
    """A struct of counts over one whole text: words, characters in words, symbols, repeated lines,
    words in repeated five-word windows, and exclamation or question marks."""

    @F.arrow_udf(MEASURES_TYPE)
    def measured(texts: pa.Array) -> pa.Array:
        slices = [_measure_slice(*part) for part in textscan.text_slices(texts)]
        columns = [np.concatenate(parts) if slices else np.zeros(0, np.int64)
                   for parts in (zip(*slices) if slices else [[]] * len(MEASURES))]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], MEASURES)

    return measured(text)


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def signal_level(m: Column, signal: str) -> Column:
    """The smallest cutoff, in hundredths, that does not reject the document (0 for no words)."""
    part, whole = SIGNALS[signal]
    share = 100 * m[part] / F.greatest(m[whole], F.lit(1))
    return F.least(F.ceil(share), F.lit(CUTOFFS[0] + 1)).cast("int")


def stratum(lang: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), lang), F.lit("null"))


def binomial_tail(false_rejections: int, good: int, rate: float) -> float:
    """P(X <= false_rejections) for X binomial with `good` trials of probability `rate`.

    At most the error probability: the true rate of false rejections is below `rate`.
    """
    if good == 0:
        return 1.0
    k = np.arange(false_rejections + 1)
    choose = math.lgamma(good + 1) - np.array([math.lgamma(x + 1) + math.lgamma(good - x + 1) for x in k])
    return float(min(1.0, np.exp(choose + k * math.log(rate) + (good - k) * math.log1p(-rate)).sum()))


def choose_cutoff(levels: pd.DataFrame, max_false_rejection: float, error: float) -> int | None:
    """The certified cutoff that best separates the tuning half, or None.

    `levels` counts documents by level, label (good) and half (holdout).
    """
    def above(good: bool, holdout: bool) -> np.ndarray:
        rows = levels[(levels.good == good) & (levels.holdout == holdout)]
        counts = np.bincount(rows.level, weights=rows.documents, minlength=CUTOFFS[0] + 2)
        return np.append(np.cumsum(counts[::-1])[::-1], 0)

    held, good, bad = above(True, True), above(True, False), above(False, False)
    best, gain = None, 0.0
    for cutoff in CUTOFFS:
        if binomial_tail(int(held[cutoff + 1]), int(held[0]), max_false_rejection) > error:
            break
        caught = bad[cutoff + 1] / max(bad[0], 1) - GOOD_WEIGHT * good[cutoff + 1] / max(good[0], 1)
        if caught > gain:
            best, gain = cutoff, caught
    return best


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, stratum and counts (`m`) of each document."""
    return documents.select("doc_id", stratum(F.col("lang")).alias("stratum"), measures(F.col("text")).alias("m"))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                  error: float = 0.05) -> DataFrame:
    """One row per stratum with a column per signal: its cutoff in hundredths, or null for none.

    `measured` comes from `measure`, `labels` has doc_id and quality (1 good, 0 bad). With probability
    1 - error, in every stratum at once, the cutoffs together reject at most `max_false_rejection` of
    the good documents like those labelled.
    """
    quality = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged = measured.where(~base_failed(F.col("m"))).join(quality, "doc_id")
    levels = F.explode(F.array(*(F.struct(F.lit(s).alias("signal"), signal_level(F.col("m"), s).alias("level"))
                                 for s in SIGNALS)))
    counts = (
        judged.select("stratum", (F.col("quality") > 0).alias("good"), levels.alias("at"),
                      (F.crc32(F.col("doc_id").cast("string")) % 2 == 1).alias("holdout"))
        .groupBy("stratum", "good", "holdout", "at.signal", "at.level").agg(F.count("*").alias("documents"))
        .checkpoint()
    )
    tests = len(SIGNALS) * max(1, counts.select("stratum").distinct().count())
    rate = max_false_rejection / len(SIGNALS)

    def cutoffs(levels: pd.DataFrame) -> pd.DataFrame:
        row = {"stratum": [levels.stratum.iloc[0]]}
        for signal in SIGNALS:
            row[signal] = pd.array([choose_cutoff(levels[levels.signal == signal], rate, error / tests)], "Int32")
        return pd.DataFrame(row)

    schema = "stratum string, " + ", ".join(f"{s} int" for s in SIGNALS)
    return counts.groupBy("stratum").applyInPandas(cutoffs, schema).checkpoint()


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add base_failed and kept: neither a base rule nor a cutoff of the document's stratum rejects it."""
    few = cutoffs.count() <= 10_000
    rejected = F.lit(False)
    for signal in SIGNALS:
        rejected = rejected | F.coalesce(signal_level(F.col("m"), signal) > F.col(signal), F.lit(False))
    return measured.join(F.broadcast(cutoffs) if few else cutoffs, "stratum", "left").select(
        *measured.columns, base_failed(F.col("m")).alias("base_failed"),
        (~base_failed(F.col("m")) & ~rejected).alias("kept"))


def quality_verdicts(documents: DataFrame, labels: DataFrame, **risk) -> DataFrame:
    """Per document: doc_id, its counts, base_failed and kept."""
    measured = measure(documents).checkpoint()
    return judge(measured, learn_cutoffs(measured, labels, **risk)).select("doc_id", "m.*", "base_failed", "kept")


def keep_good(documents: DataFrame, labels: DataFrame, **risk) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    cutoffs = learn_cutoffs(measure(documents), labels, **risk)
    whole = documents.select(F.struct("*").alias("document"), stratum(F.col("lang")).alias("stratum"), measures(F.col("text")).alias("m"))
    return judge(whole, cutoffs).where("kept").select("document.*")
