"""Byte-level BPE encoding and decoding of whole texts, many words at a time.

Texts are split into words by the vocabulary's split pattern. Words not met before are encoded
together: the symbols of all of them lie in one flat array, and each round finds the rank of every
adjacent pair by binary search over the sorted pair keys and merges each word's lowest-ranked pair.
Texts repeat their words, so later texts mostly look words up.

The vocabulary is a `tokenizers` JSON file of a byte-level BPE model. Identifiers equal those of that
library, added tokens (such as an end-of-text mark) in a text included. Null texts count as empty, an
empty text has no identifiers, and a text of any length is encoded whole, in pieces cut between words.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.textscan import ranges, release_memory

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters split into words at a time, and distinct words remembered by each Python worker.
PIECE_CHARACTERS = 1 << 19
REMEMBERED_WORDS = 1 << 17

#: Encoded texts are handed on as soon as they have so many identifiers together.
IDS_AT_ONCE = 1 << 19

_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Merges, identifiers and bytes of one vocabulary file, with the words encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        characters = byte_characters()
        self._byte_ids = np.array([ids[c] for c in characters], np.int64)
        self._size = max(ids.values()) + 1
        left, right = (np.array([ids[pair[side]] for pair in merges], np.int64) for side in (0, 1))
        keys = left * self._size + right
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)

        added = {token["content"]: token["id"] for token in spec.get("added_tokens") or []}
        self._added = added
        self._added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        byte_of = {c: b for b, c in enumerate(characters)}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        spelled |= {i: token.encode() for token, i in added.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_sizes = np.array([len(t) for t in tokens], np.int64)
        self._token_starts = np.cumsum(self._token_sizes) - self._token_sizes
        self._split = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _forget(self):
        self._number: dict[str, int] = {}
        self._flat = np.zeros(0, np.int64)
        self._starts = self._sizes = np.zeros(0, np.int64)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The identifiers of all words in one array, and how many each word has."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = symbols[:-1] * self._size + symbols[1:]
            place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = (self._keys[place] == keys) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self._ranks[place], _NO_RANK), _NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), length)
            finished = lowest == _NO_RANK
            done.append((word[finished], symbols[finished]))
            merge = np.flatnonzero((rank == lowest) & ~finished)
            # Of overlapping pairs, as in a run of one symbol, every second one merges.
            run = np.append(True, np.diff(merge) != 1)[:len(merge)]
            since = np.arange(len(merge)) - np.maximum.accumulate(np.where(run, np.arange(len(merge)), 0))
            merge = merge[since % 2 == 0]
            symbols[merge] = self._merged[rank[merge]]
            keep = ~finished
            keep[merge + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done:
            return np.zeros(0, np.int64), sizes
        word, symbols = (np.concatenate(parts) for parts in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The identifiers of all words in one array, and how many each word has."""
        if len(self._number) > REMEMBERED_WORDS:
            self._forget()
        number = self._number
        fresh = list(set(words).difference(number))
        if fresh:
            flat, sizes = self.merge_words([w.encode() for w in fresh])
            number.update(zip(fresh, range(len(number), len(number) + len(fresh))))
            self._starts = np.concatenate((self._starts, len(self._flat) + np.cumsum(sizes) - sizes))
            self._sizes = np.concatenate((self._sizes, sizes))
            self._flat = np.concatenate((self._flat, flat))
        at = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        return self._flat[ranges(self._starts[at], self._sizes[at])], self._sizes[at]

    def _pieces(self, text: str) -> Iterator[str]:
        """The text in pieces, cut only before a single space between two words."""
        start = 0
        while len(text) - start > PIECE_CHARACTERS:
            cut = text.find(" ", start + PIECE_CHARACTERS)
            while 0 < cut < len(text) - 1 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
                cut = text.find(" ", cut + 1)
            if not 0 < cut < len(text) - 1:
                break
            yield text[start:cut]
            start = cut
        yield text[start:]

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The identifiers of each whole text, in order."""
        words: list[str] = []
        ends: list[int] = []  # where each finished text's words end among those not yet encoded
        begun: list[np.ndarray] = []  # what the first of them has already
        waiting = 0

        def encode_waiting() -> Iterator[np.ndarray]:
            nonlocal words, ends, begun, waiting
            flat, sizes = self._encode_words(words)
            at = np.concatenate(([0], np.cumsum(sizes)))[[0, *ends, len(words)]]
            for k in range(len(ends)):
                yield np.concatenate((*begun, flat[at[k]:at[k + 1]]))
                begun = []
            begun.append(flat[at[-2]:])
            words, ends, waiting = [], [], 0

        for text in texts:
            for part in self._added_pattern.split(text) if self._added_pattern else [text]:
                if part in self._added:
                    yield from encode_waiting()
                    begun.append(np.array([self._added[part]], np.int64))
                    continue
                for piece in self._pieces(part):
                    words += self._split.findall(piece)
                    waiting += len(piece)
                    if waiting > PIECE_CHARACTERS:
                        yield from encode_waiting()
            ends.append(len(words))
        yield from encode_waiting()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of identifiers; bytes that are not UTF-8 become U+FFFD."""
        at = ranges(self._token_starts[ids], self._token_sizes[ids])
        return self._token_bytes[at].tobytes().decode("utf-8", "replace")


def encoded_lists(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[pa.ListArray]:
    """The identifiers of each text (null: none), a bounded number of them at a time, however many texts there are."""
    rows: list[np.ndarray] = []
    held = 0
    for number, ids in enumerate(vocabulary.encode_all(t.as_py() or "" for t in texts), 1):
        rows.append(ids.astype(np.int32))
        held += len(ids)
        if held >= IDS_AT_ONCE or number == len(texts):
            offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
            flat = np.concatenate(rows)
            rows, held = [], 0
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            del flat
            release_memory()


def encoded(text: Column, path: str) -> Column:
    """The identifiers of each text, as an array of integers.

    `path` is a vocabulary file that every executor can open. Each task reads it once and drops it at its end.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v = Vocabulary(path)
        for texts in batches:
            yield from encoded_lists(v, texts)
            del texts
            release_memory()
        del v
        release_memory()

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of each array of identifiers (null: empty)."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v = Vocabulary(path)
        for rows in batches:
            yield pa.array([v.decode(np.array(r.as_py() or [], np.int64)) for r in rows], pa.string())

    return decode(ids)


def round_trip_digests(text: Column, path: str) -> Column:
    """A struct of n_tokens, ids_sha256 and decoded_sha256 of each text, encoded and decoded again.

    The digests are of the identifiers as little-endian unsigned 32-bit integers and of the decoded
    text in UTF-8. Identifiers are held for a few texts at a time.
    """

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v = Vocabulary(path)
        for texts in batches:
            counts, of_ids, of_texts = [], [], []
            for ids in v.encode_all(t.as_py() or "" for t in texts):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                of_texts.append(hashlib.sha256(v.decode(ids).encode()).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                                             ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
