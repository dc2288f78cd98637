"""Removing byte strings that occur more than once anywhere in a corpus.

Two suffixes that share LENGTH bytes also share a sampled position within their first PERIOD bytes, at the
same distance. That is what a difference cover ensures; here the bytes choose the cover: each suffix takes
the position, among its first PERIOD, whose next few bytes hash lowest. So only suffixes below a sampled
string that recurs can repeat, and only these are compared. They fall into buckets by that string, which
Spark spreads over tasks, so memory holds one bucket's share at a time. Within a bucket, suffixes with the
same surroundings are settled together by one rank, however long the text they share; the others, at the
edges of repeated passages, are ranked by their own LENGTH bytes.

Texts are judged as UTF-8 bytes; null texts are empty; texts shorter than LENGTH keep everything. Rows that
repeat a document count as copies. Ranks are 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.textscan import ranges

LENGTH = 400
#: Every suffix has a sampled position among its first PERIOD bytes.
PERIOD = 128
#: Bytes that name a sampled position; with the way to it they fit into LENGTH.
NAME_BYTES = LENGTH - PERIOD + 1
#: Bytes whose hash decides which position is sampled.
LANDMARK_BYTES = 16

_LOW_BITS = np.uint64(2**32 - 1)

#: `place` packs the starts that a position stands for: the first one times PERIOD, plus how many follow.
SAMPLE_TYPE = "id bigint, text_hash int, place bigint, name bigint, surroundings bigint"


def _landmarks(hashes: textscan.SpanHashes) -> np.ndarray:
    """For each place, the first of the PERIOD places from there on whose landmark hash is lowest."""
    keys = hashes.rolling(LANDMARK_BYTES) & ~_LOW_BITS
    keys |= np.arange(len(keys), dtype=np.uint64)
    width = 1
    while width < PERIOD:
        step = min(width, PERIOD - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return (keys & _LOW_BITS).astype(np.int64)


def samples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sampled positions as (text, place, name, surroundings).

    `place` packs the starts, within the text, of the suffixes that the position stands for;
    `name` ranks the bytes after it and `surroundings` all bytes that these suffixes compare.
    """
    hashes = textscan.SpanHashes(data)
    landmark = _landmarks(hashes)
    begins = offsets[:-1][np.diff(offsets) >= LENGTH]
    first = np.union1d(np.flatnonzero(landmark[1:] != landmark[:-1]) + 1, begins)
    text = textscan.owners(first, offsets)
    last = np.minimum(np.append(first[1:], len(landmark)) - 1, offsets[text + 1] - LENGTH)
    stands = first <= last
    first, last, text = first[stands], last[stands], text[stands]
    position = landmark[first]
    name = hashes.of(position, position + NAME_BYTES)
    way = ((position - first) * PERIOD + position - last).astype(np.uint64)
    surroundings = textscan.mix(hashes.of(first, last + LENGTH) + textscan.mix(way + np.uint64(1)))
    return text, (first - offsets[text]) * PERIOD + last - first, name.view(np.int64), surroundings.view(np.int64)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for data, offsets in textscan.text_slices(batch.column("text")):
            own, *columns = samples(data, offsets)
            ids = [batch.column(c).to_numpy(zero_copy_only=False)[row + own] for c in ("id", "text_hash")]
            row += len(offsets) - 1
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*ids, *columns)], names=["id", "text_hash", "place", "name", "surroundings"])


def _ranks(text: Column, spans: Column) -> Column:
    """(start, rank) of the LENGTH bytes at every start that the spans (first, last) of a text cover."""

    @F.arrow_udf("array<struct<start: int, rank: bigint>>")
    def ranked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        sizes, starts, ranks, row = [0], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
        for data, offsets in textscan.text_slices(texts):
            hashes = textscan.SpanHashes(data)
            for begin in offsets[:-1]:
                own = spans[row].values
                first, last = own.field("first").to_numpy(), own.field("last").to_numpy()
                start = np.unique(ranges(first, last - first + 1))
                sizes.append(len(start))
                starts.append(start.astype(np.int32))
                ranks.append(hashes.of(start + begin, start + begin + LENGTH).view(np.int64))
                row += 1
        values = pa.StructArray.from_arrays([pa.array(np.concatenate(starts)), pa.array(np.concatenate(ranks))], ["start", "rank"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), values)

    return ranked(text, spans)


def _covered(data: bytes, spans: pa.StructScalar) -> np.ndarray:
    """Which bytes lie in LENGTH bytes that begin within one of the spans."""
    edges = np.zeros(len(data) + 1, np.int64)
    if spans.is_valid:
        np.add.at(edges, spans.values.field("first").to_numpy(), 1)
        np.add.at(edges, spans.values.field("last").to_numpy() + LENGTH, -1)
    return np.cumsum(edges[:-1]) > 0


def removed(text: Column, spans: Column) -> Column:
    """A struct of n_bytes, n_removed, n_spans and kept_sha256 of each text without its repeated bytes."""

    @F.arrow_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            data = (text.as_py() or "").encode()
            gone = _covered(data, own)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum()), hashlib.sha256(kept).hexdigest()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()])]
        return pa.StructArray.from_arrays(columns or [pa.array([], pa.int64())] * 3 + [pa.array([], pa.string())],
                                          ["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return remove(text, spans)


def _recurring(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value in a column other rows have too."""
    again = rows.groupBy(column).agg(F.count("*").alias("times")).where("times > 1").select(F.col(column).alias("recurring"))
    value, counted = rows[column], again["recurring"]
    # The second key has the counted values dealt anew; only then can Spark split a hot one's rows.
    return rows.join(again, (value == counted) & (F.pmod(value, F.lit(2)) == F.pmod(counted, F.lit(2)))).select(*(rows[c] for c in rows.columns))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Per text (id, text_hash) with repeats: `spans`, the (first, last) starts of repeated strings."""
    key = ["id", "text_hash"]
    sampled = texts.where(F.octet_length("text") >= LENGTH).mapInArrow(_sampled, SAMPLE_TYPE)
    named = _recurring(sampled, "name").checkpoint()
    # Of suffixes with the same surroundings one speaks for all against those with others.
    voice = F.xxhash64(*key, "place")
    alike = named.groupBy("name", "surroundings").agg(F.count("*").alias("alike"), F.min(voice).alias("speaker"))
    kinds = alike.groupBy("name").agg(F.count("*").alias("kinds"))
    first = F.expr(f"int(place div {PERIOD})")
    last = first + F.expr(f"int(place % {PERIOD})")
    found = named.join(alike.join(kinds, "name"), ["name", "surroundings"]).select(
        *key, first.alias("first"), last.alias("last"), (F.col("alike") > 1).alias("repeated"), ((F.col("kinds") > 1) & (F.col("speaker") == voice)).alias("speaks"))
    unsettled = found.where("speaks").groupBy(*key).agg(F.collect_list(F.struct("first", "last")).alias("unsettled"))
    ranked = texts.join(unsettled, key).select(*key, F.explode(_ranks(F.col("text"), F.col("unsettled"))).alias("r")).select(*key, "r.*")
    edges = _recurring(ranked, "rank").select(*key, F.col("start").alias("first"), F.col("start").alias("last"))
    spans = found.where("repeated").select(*key, "first", "last").union(edges)
    return spans.groupBy(*key).agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Texts without a doc_id go by their own hash, so that no task gets them all; the sign of text_hash marks them.
    own = F.hash(text)
    texts = documents.select(
        F.coalesce("doc_id", F.xxhash64(text)).alias("id"),
        F.when(F.col("doc_id").isNull(), own.bitwiseOR(F.lit(-2**31))).otherwise(own.bitwiseAND(F.lit(2**31 - 1))).alias("text_hash"),
        text.alias("text"))
    return texts.join(repeated_spans(texts), ["id", "text_hash"], "left").select(
        F.when(F.col("text_hash") >= 0, F.col("id")).alias("doc_id"), removed(F.col("text"), F.col("spans")).alias("r")).select("doc_id", "r.*")
