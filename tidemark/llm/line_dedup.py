"""Dropping lines that repeat an earlier line, up to one word (in short lines one character) added, left out or replaced.

The earliest of such lines stays; documents are ordered by doc_id (null last), lines by their place.
Copies are lines of the same words. Near-copies are found by their deletion neighbourhood: a line emits
itself and each version of itself with one word left out, as hashed keys. Lines that differ in one word
then share a key, and within a key only the earliest line for each place of the missing word matters, so
a key of any number of lines costs each of them one lookup. Found pairs are verified word by word.

Only lines that share their first or last half with another line can have a near-copy, and only with the edit
in the other half, so only these emit a neighbourhood, and only that half of it. One word is much of a line of fewer than MIN_WORDS words, so these are compared in the
same way by their characters, white space aside: a notice with another year's last digit is a near-copy. In
lines of fewer than MIN_CHARACTERS even one character is much ("Page 1"), so these must be equal.
A near-copy is dropped even if the line it resembles is itself dropped for a still earlier one. Null and
empty texts have no lines, lines without words always stay, and rows that repeat a document are treated
alike.

Few lines of a corpus resemble another. So lines are looked up by hashed keys first, and text and keys move
between tasks only for lines that a sieve of fixed size lets through; joins then settle which of them are meant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan

MIN_WORDS = 8
MIN_CHARACTERS = 12

#: Rows of 64 bits in a sieve: 8 MB, which tell tens of millions of lines from the rest.
SIEVE_ROWS = 2**20

#: From the first word of a line to its end.
WORDY_LINE = r"[^\x20\x09-\x0D][^\n]*"

_LAST_ID = 2**63 - 1
_WHOLE = -1

LINE_TYPE = "id bigint, document bigint, line int, words bigint, halves array<bigint>"


def _halves(hashes: textscan.SpanHashes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Four keys per line: its first and last half, as it counts beside a line as long and a shorter one."""
    size = last - first
    keys = []
    for half in (size // 2, (size - 1) // 2):
        for side, hashed in enumerate((hashes.of(first, first + half), hashes.of(last - half, last))):
            keys.append(textscan.mix(hashed + (2 * half + side).astype(np.uint64)))
    return np.stack(keys, axis=1).view(np.int64)


def _characters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[textscan.SpanHashes, np.ndarray, np.ndarray]:
    """The characters of some lines without white space, and where those of each line start and end."""
    line = np.repeat(np.arange(len(start)), end - start)
    data = data[textscan.ranges(start, end - start)]
    solid = ~textscan.WHITE_SPACE[data]
    data, line = data[solid], line[solid]
    begin = np.flatnonzero(data & 0xC0 != 0x80)
    # Mixed once more, since a character is no word of one letter.
    characters = textscan.mix(textscan.SpanHashes(data).of(begin, np.append(begin, len(data))[1:]))
    count = textscan.count_by_text(line[begin], len(start))
    last = np.cumsum(count)
    return textscan.SpanHashes(characters), last - count, last


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that has words, with a key of its words and of its halves."""
    for batch in batches:
        row = 0
        for data, offsets in textscan.text_slices(batch.column("text")):
            word_start, word_end, _ = textscan.word_spans(data, offsets)
            start, end, text = textscan.line_spans(data, offsets)
            number = np.arange(len(start)) - np.searchsorted(text, text)
            first, last = np.searchsorted(word_start, start), np.searchsorted(word_start, end)
            wordy = np.flatnonzero(last > first)
            start, end, first, last, text, number = (x[wordy] for x in (start, end, first, last, text, number))
            hashes = textscan.SpanHashes(textscan.SpanHashes(data).of(word_start, word_end))
            long = last - first >= MIN_WORDS
            short = np.flatnonzero(~long)
            characters, left, right = _characters(data, start[short], end[short])
            enough = right - left >= MIN_CHARACTERS
            halved = np.concatenate((np.flatnonzero(long), short[enough]))
            halves = np.concatenate((_halves(hashes, first[long], last[long]), _halves(characters, left[enough], right[enough])))
            halves = halves[np.argsort(halved)].ravel()
            ends = np.concatenate(([0], np.cumsum(4 * np.bincount(halved, minlength=len(long))))).astype(np.int32)
            ids = [pa.array(batch.column(c).to_numpy(zero_copy_only=False)[row + text]) for c in ("id", "document")]
            row += len(offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(number.astype(np.int32)), pa.array(hashes.of(first, last).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(halves))],
                names=["id", "document", "line", "words", "halves"])


def _variants(hashes: textscan.SpanHashes, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each span whole and without each of its items, the place left out, and the number of the span."""
    count = last - first
    own = np.repeat(np.arange(len(count)), count)
    left_out = textscan.ranges(first, count)
    return (np.concatenate((hashes.without(first[own], last[own], left_out), hashes.of(first, last))),
            np.concatenate((left_out - first[own], np.full(len(count), _WHOLE))),
            np.concatenate((own, np.arange(len(count)))))


def neighbourhood(line: Column) -> Column:
    """Keys of each line whole (place -1) and with the word, in short lines the character, at each place left out."""

    @F.arrow_udf("array<struct<key: bigint, place: int>>")
    def keys(lines: pa.Array) -> pa.Array:
        sizes, key, place = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for data, offsets in textscan.text_slices(lines):
            word_start, word_end, text = textscan.word_spans(data, offsets)
            hashes = textscan.SpanHashes(textscan.SpanHashes(data).of(word_start, word_end))
            count = textscan.count_by_text(text, len(offsets) - 1)
            last = np.cumsum(count)
            long, short = np.flatnonzero(count >= MIN_WORDS), np.flatnonzero(count < MIN_WORDS)
            by_word = _variants(hashes, (last - count)[long], last[long])
            by_character = _variants(*_characters(data, offsets[:-1][short], offsets[1:][short]))
            owner = np.concatenate((long[by_word[2]], short[by_character[2]]))
            order = np.argsort(owner, kind="stable")
            key.append(np.concatenate((by_word[0], by_character[0]))[order].view(np.int64))
            place.append(np.concatenate((by_word[1], by_character[1]))[order].astype(np.int32))
            sizes.append(textscan.count_by_text(owner, len(count)))
        values = pa.StructArray.from_arrays([pa.array(np.concatenate(key)), pa.array(np.concatenate(place))], ["key", "place"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), values)

    return keys(line)


def compared_parts(line: str) -> list[bytes] | list[str]:
    """The words of a line, or the characters of a short one."""
    # bytes.split() parts words at the same six white-space characters as the word scan.
    words = line.encode().split()
    return words if len(words) >= MIN_WORDS else list(b"".join(words).decode())


def one_edit_apart(a: list, b: list) -> bool:
    """Whether one part added, left out or replaced at most turns a into b."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest_a, rest_b = a[same:], b[same:]
    return rest_a[len(a) >= len(b):] == rest_b[len(b) >= len(a):]


def _verified(a: Column, b: Column) -> Column:
    @F.arrow_udf("boolean")
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([one_edit_apart(compared_parts(x.as_py()), compared_parts(y.as_py())) for x, y in zip(left, right)], pa.bool_())

    return check(a, b)


def _sieved(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """All rows whose key is wanted and few others, found without moving them to other tasks."""
    hashed = F.xxhash64(*key)
    slot, bit = hashed.bitwiseAND(F.lit(SIEVE_ROWS - 1)).alias("slot"), F.shiftrightunsigned(hashed, 58).cast("int").alias("bit")
    sieve = wanted.select(slot, bit).groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return rows.select("*", slot, bit).join(F.broadcast(sieve), "slot").where(F.getbit("bits", F.col("bit")) == 1).select(*rows.columns)


def _near_copies(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """`words` keys of lines that are one edit away from an earlier line."""
    halves = distinct.select("words", F.posexplode(F.array_distinct("halves")).alias("side", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1")
    is_last = F.col("side") % 2 == 1  # first and last halves take turns
    sides = halves.join(shared, "half").groupBy("words").agg(F.bool_or(~is_last).alias("same_start"), F.bool_or(is_last).alias("same_end")).checkpoint()
    wanted = sides.join(_sieved(distinct.select("words", "first"), sides, "words"), "words").select("*", "first.*").checkpoint()
    place = ["id", "document", "line"]
    split = texts.select("id", "document", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = (
        _sieved(split, wanted, *place).join(wanted, place)
        .groupBy("words").agg(*(F.first(c).alias(c) for c in ("first", "content", "same_start", "same_end"))).checkpoint()
    )
    keys = lines.select("words", "same_start", "same_end", neighbourhood(F.col("content")).alias("keys"))
    half = F.floor((F.size("keys") - 2) / 2)  # of the parts, one fewer than the keys
    entries = keys.select("*", half.alias("half"), F.size("keys").alias("size"), F.explode("keys").alias("n")).select("*", "n.*").where(
        (F.col("place") == _WHOLE) | F.col("same_start") & (F.col("place") >= F.col("half"))
        | F.col("same_end") & (F.col("place") < F.col("size") - 1 - F.col("half"))).select("words", "key", "place")
    common = entries.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key")
    entries = entries.join(common, "key").join(lines.select("words", "first"), "words").checkpoint()
    # Per key: the earliest line for each place of the missing part. Lines that miss a part at different
    # places may be two edits apart; the whole line is one edit from all.
    own = F.struct("first", "words")
    by_place = entries.groupBy("key", "place").agg(F.min(own).alias("earliest"))
    by_key = by_place.groupBy("key").agg(
        F.min("earliest").alias("any"), F.min(F.when(F.col("place") == _WHOLE, F.col("earliest"))).alias("whole"))
    earlier = by_place.join(by_key, "key").select(
        "key", "place", F.when(F.col("place") == _WHOLE, F.col("any")).otherwise(F.least("earliest", "whole")).alias("partner"))
    links = (
        entries.drop("first").join(earlier, ["key", "place"]).where("partner.words != words")  # no partner is later
        .groupBy("words").agg(F.min("partner")["words"].alias("partner"))
    )
    a, b = (lines.select(F.col("words").alias(x), F.col("content").alias(f"{x}_content")) for x in ("words", "partner"))
    return links.join(a, "words").join(b, "partner").where(_verified(F.col("words_content"), F.col("partner_content"))).select("words")


def _keyed(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), F.xxhash64(text).alias("document"), text.alias("text"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_lines (with words), n_copies, n_near_copies and `dropped`, the places of both
    from 0 in order."""
    texts = _keyed(documents)
    lines = texts.select("id", "document", "text").mapInArrow(_lines, LINE_TYPE)
    place = F.struct("id", "document", "line")
    distinct = lines.groupBy("words").agg(F.min(place).alias("first"), F.first("halves").alias("halves"), F.count("*").alias("lines")).checkpoint()
    near = _near_copies(texts, distinct).withColumn("near", F.lit(True))
    verdicts = distinct.where("lines > 1").select("words", "first").join(near, "words", "full").select(
        "words", "first", F.coalesce("near", F.lit(False)).alias("near"))
    found = (
        lines.select("id", "document", "line", "words").join(verdicts, "words").where(F.col("near") | (F.col("first") != place))
        .groupBy("id", "document").agg(
            F.collect_set(F.when(~F.col("near"), F.col("line"))).alias("copies"),
            F.collect_set(F.when(F.col("near"), F.col("line"))).alias("near_copies"))
    )
    copies, near_copies = (F.coalesce(c, F.array().cast("array<int>")) for c in ("copies", "near_copies"))
    n_lines = F.regexp_count("text", F.lit(WORDY_LINE)).cast("long").alias("n_lines")
    return texts.select("doc_id", "id", "document", n_lines).join(found, ["id", "document"], "left").select(
        "doc_id", "n_lines", F.size(copies).cast("long").alias("n_copies"), F.size(near_copies).cast("long").alias("n_near_copies"),
        F.sort_array(F.concat(copies, near_copies)).alias("dropped"), "document")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines, with all their columns."""
    found = repeated_lines(documents.select("doc_id", "text")).where(F.size("dropped") > 0).select(
        F.col("doc_id").alias("of_id"), F.col("document").alias("of_text"), "dropped").distinct()
    whole = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("own_text"))
    same = F.col("own_id").eqNullSafe(F.col("of_id")) & (F.col("own_text") == F.col("of_text"))
    kept = F.filter(F.split("row.text", "\n"), lambda _, place: ~F.array_contains("dropped", place))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return whole.join(found, same, "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
