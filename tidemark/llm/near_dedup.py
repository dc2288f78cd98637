"""Near-duplicate documents by weighted MinHash signatures made of hashed darts (DartMinHash).

A document is a weighted set: its five-word shingles, each as heavy as it is frequent. Hashing throws
darts at the region that an element's weight covers; the same darts hit the same regions in every
document. Every dart belongs to one coordinate of the signature, and the earliest dart of each coordinate
stays, so two signatures agree in a coordinate as often as their weighted sets overlap. One throw fills all
coordinates at once.

Documents that agree in a band of coordinates are candidates. Within a band each links to one centre,
never to all others; links count only if the exact weighted Jaccard similarity reaches the threshold.
Texts of one band that the centres left in different groups are compared too if they share one of their
rarest shingles, which similar texts always do; so groups are as complete as the bands are.

Texts that are equal form one node, whatever their number. Null texts count as empty and texts without
words are alike. A text of fewer than five words is one shingle. Documents with a null doc_id take part
but never name a group that has another.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.components import components
from tidemark.llm.rows import keep_once, known_to_all, text_digest

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: At similarity 0.8 two texts share no band with a chance of 0.0007, at 0.3 they share one with 0.02.
BANDS = 24
BAND_ROWS = 6
COORDINATES = BANDS * BAND_ROWS
#: Darts thrown at each document on average, enough to leave a coordinate empty in one of 50 documents.
DARTS = COORDINATES * (math.log(COORDINATES) + 4)

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text and the number of their text, in order of both.

    The second occurrence of a shingle has another hash than the first, and so on: two texts share as
    many hashes as their weighted sets have weight in common.
    """
    starts, ends, text = textscan.word_spans(data, offsets)
    words = textscan.SpanHashes(data).of(starts, ends)
    hashes, at = textscan.window_hashes(words, text, SHINGLE_WORDS)
    owner = text[at]
    counts = textscan.count_by_text(text, len(offsets) - 1)
    short = np.flatnonzero(counts < SHINGLE_WORDS)
    first = np.searchsorted(text, short)
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        has = np.flatnonzero(counts[short] > k)
        whole[has] = textscan.mix(whole[has] * _STEP + words[first[has] + k])
    hashes, owner = np.concatenate((hashes, whole)), np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    place = np.arange(len(hashes))
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)]
    occurrence = (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)
    return textscan.mix(hashes + occurrence * _STEP), owner


def dart_signatures(cells: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """A row of COORDINATES values per text, from unit cells of weight in order of their text.

    Darts reach each cell at times that form a Poisson process. Only darts before a time that suits the
    text's total weight are thrown; a text with an empty coordinate gets twice that time.
    """
    signature = np.zeros((texts, COORDINATES), np.uint64)
    until = DARTS / np.maximum(np.bincount(owner, minlength=texts), 1)
    waiting = np.arange(texts)
    while len(waiting):
        seeds, text = cells, owner
        time, times, darts, keys = np.zeros(len(cells)), [], [], []
        dart = 0
        while len(seeds):
            dart += 1
            hashed = textscan.mix(seeds + np.uint64(dart * int(_STEP) % 2**64))
            time = time - np.log(((hashed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            hit = np.flatnonzero(time <= until[text])
            seeds, text, time, hashed = seeds[hit], text[hit], time[hit], hashed[hit]
            coordinate = textscan.mix(hashed) % np.uint64(COORDINATES)
            times.append(time)
            darts.append(hashed)
            keys.append(text * COORDINATES + coordinate.astype(np.int64))
        latest_first = np.argsort(-np.concatenate(times), kind="stable")
        keys = np.concatenate(keys)[latest_first]
        flat = signature.reshape(-1)
        flat[keys] = np.concatenate(darts)[latest_first]  # the earliest is written last
        filled = np.zeros(texts * COORDINATES, bool)
        filled[keys] = True
        waiting = waiting[~filled.reshape(texts, -1).all(axis=1)[waiting]]
        until[waiting] *= 2
        again = np.isin(owner, waiting)
        cells, owner = cells[again], owner[again]
    return signature


def bands(text: Column) -> Column:
    """The band values of each whole text: two texts are candidates if they share one."""

    @F.arrow_udf("array<bigint>")
    def banded(texts: pa.Array) -> pa.Array:
        rows = [np.zeros((0, BANDS), np.uint64)]
        for data, offsets in textscan.text_slices(texts):
            signature = dart_signatures(*shingle_cells(data, offsets), len(offsets) - 1)
            signature = signature.reshape(-1, BANDS, BAND_ROWS)
            value = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), signature.shape[:2])
            for k in range(BAND_ROWS):
                value = textscan.mix(value * _STEP + signature[:, :, k])
            rows.append(value)
        flat = np.concatenate(rows).view(np.int64).reshape(-1)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), pa.array(flat))

    return banded(text)


def shingles(text: Column) -> Column:
    """The weighted shingle set of each whole text, as sorted 32-bit hashes."""

    @F.arrow_udf("array<int>")
    def shingled(texts: pa.Array) -> pa.Array:
        sizes, flat = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        for data, offsets in textscan.text_slices(texts):
            cells, owner = shingle_cells(data, offsets)
            cells = (cells >> np.uint64(32)).astype(np.uint32).view(np.int32)
            flat.append(cells[np.lexsort((cells, owner))])
            sizes.append(textscan.count_by_text(owner, len(offsets) - 1))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(flat)))

    return shingled(text)


def similarity(a: Column, b: Column) -> Column:
    """The weighted Jaccard similarity of two shingle sets."""

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left, right):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            both = np.sort(np.concatenate((x, y)), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            found.append(common / max(len(both) - common, 1))
        return pa.array(found, pa.float64())

    return jaccard(a, b)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose similarity reaches MIN_SIMILARITY."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_shingles")) for x in "ab")
    size_a, size_b = F.size("a_shingles"), F.size("b_shingles")
    alike_in_size = F.least(size_a, size_b) >= MIN_SIMILARITY * F.greatest(size_a, size_b)
    return (pairs.join(a, "a").join(b, "b").where(alike_in_size)
            .where(similarity(F.col("a_shingles"), F.col("b_shingles")) >= MIN_SIMILARITY).select("a", "b"))


def _sharing_rare_shingles(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes (node, component, shingles) in different components that may be similar.

    Similar sets share one of their rarest shingles: if all of the rarest fifth of one set (and one more)
    were missing in the other, too few would be left. Passages that many texts share are not rare, so
    texts with nothing else in common never meet.
    """
    size = F.size("shingles")
    cells = nodes.select("node", "component", size.alias("size"), F.explode("shingles").alias("shingle"))
    common = cells.groupBy("shingle").agg(F.count("*").alias("nodes")).where("nodes > 1")
    counted = cells.join(common, "shingle", "left").withColumn("nodes", F.coalesce("nodes", F.lit(1)))
    rarest = counted.groupBy("node", "component", "size").agg(F.sort_array(F.collect_list(F.struct("nodes", "shingle"))).alias("shingles"))
    needed = F.ceil(MIN_SIMILARITY * F.col("size") - 1e-9)
    rarest = rarest.select("node", "component", "size", F.posexplode(F.slice("shingles", F.lit(1), (F.col("size") - needed + 1).cast("int"))))
    rarest = rarest.where("col.nodes > 1").select("node", "component", "size", "pos", F.col("col.shingle").alias("shingle")).checkpoint()
    a, b = (rarest.select("shingle", *(F.col(c).alias(f"{x}_{c}") for c in ("node", "component", "size", "pos"))) for x in "ab")
    # Before the first shared shingle nothing is common, so at most the shorter rest of the two sets is.
    in_common = F.least(F.col("a_size") - F.col("a_pos"), F.col("b_size") - F.col("b_pos"))
    possible = (F.col("a_node") < F.col("b_node")) & (F.col("a_component") != F.col("b_component")) & (
        (1 + MIN_SIMILARITY) * in_common + 1e-6 >= MIN_SIMILARITY * (F.col("a_size") + F.col("b_size")))
    return a.join(b, (a["shingle"] == b["shingle"]) & possible).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def near_groups(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, group_id (the group's smallest doc_id), group_size, kept and text_key.

    One document of each group is kept, the one that names it. If several texts of the group have its
    doc_id, or all have a null one, it is the text with the smallest key. Rows equal in doc_id and text get
    the same verdict.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = documents.select("doc_id", text_digest(text).alias("text_key"), text.alias("text"))
    signed = keyed.select("doc_id", "text_key", bands(F.col("text")).alias("bands")).checkpoint()
    nodes = signed.groupBy(F.col("text_key").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")).checkpoint()
    entries = nodes.select("node", F.explode("bands").alias("band"))

    # A group's original shares more bands than its edited copies do, so the node that meets the most
    # others in all its bands becomes the centre of each of them.
    sizes = entries.groupBy("band").agg(F.count("*").alias("nodes")).where("nodes > 1")
    met = entries.join(sizes, "band").checkpoint()
    order = F.struct("met", "node")
    ranked = met.join(met.groupBy("node").agg(F.sum("nodes").alias("met")), "node")
    centres = ranked.groupBy("band").agg(F.max(order)["node"].alias("centre"))
    shared = met.join(centres, "band").select("band", "node", "centre").checkpoint()
    starred = shared.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()

    wanted = shared.select("node").distinct().join(nodes.select("node", "doc_id"), "node").checkpoint()
    wanted = known_to_all(wanted, wanted.count())
    is_wanted = (keyed["text_key"] == wanted["node"]) & keyed["doc_id"].eqNullSafe(wanted["doc_id"])
    sets = (keyed.join(wanted, is_wanted, "left_semi").select(F.col("text_key").alias("node"), shingles(F.col("text")).alias("shingles"))
            .groupBy("node").agg(F.first("shingles").alias("shingles")).checkpoint())
    links = _similar(starred, sets).checkpoint()

    # Nodes that share a band but not yet a group: the centre may have been too far from both.
    grouped = components(links)
    placed = shared.join(grouped, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = placed.join(apart, "band", "left_semi").select("node", "component").distinct()
    grouped = components(links.union(_similar(_sharing_rare_shingles(apart.join(sets, "node")), sets)))

    groups = nodes.join(grouped, "node", "left").select("node", "doc_id", "copies", F.coalesce("component", "node").alias("component"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node"))
    named = groups.groupBy("component").agg(first.alias("first"), F.sum("copies").alias("group_size"))
    named = groups.join(named, "component").select(
        F.col("node").alias("text_key"), F.col("first.doc_id").alias("group_id"), "group_size", (F.col("node") == F.col("first.node")).alias("names"))
    return signed.select("doc_id", "text_key").join(named, "text_key").select(
        "doc_id", "group_id", "group_size", (F.col("names") & F.col("doc_id").eqNullSafe(F.col("group_id"))).alias("kept"), "text_key")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """Exactly one document of each group of near-duplicates, with all its columns."""
    verdicts = near_groups(documents.select("doc_id", "text")).select("doc_id", "text_key", "kept")
    return keep_once(documents, verdicts, text_digest(F.coalesce("text", F.lit(""))))
