"""Vectorised scans over the UTF-8 bytes of Arrow string columns.

Texts lie back to back in an Arrow buffer, so words, lines and substrings are found and hashed with
array operations over that buffer, without a Python string per word. Work proceeds in slices of
bounded size, whatever the size of the Arrow batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text scanned at a time (a longer text is scanned alone), and texts looked at for them.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 10

WHITE_SPACE = np.isin(np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20])

_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) of consecutive texts; text i lies in bytes[offsets[i]:offsets[i + 1]].

    A null text counts as empty. All texts together are covered exactly once, in order.
    """
    release_memory()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for start in range(0, len(texts), SLICE_TEXTS):
        part = pc.fill_null(texts.slice(start, SLICE_TEXTS).cast(pa.large_string()), "")
        _, offset_buffer, data_buffer = part.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
        first = 0
        while first < len(part):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            first = last
    release_memory()


def release_memory() -> None:
    """Give back memory that Arrow and the C library keep of batches done with, as Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim is not None:
        trim(0)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True bytes; a run never crosses a text's end."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the words: maximal runs without ASCII white space."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    starts, ends = runs(~WHITE_SPACE[data], offsets)
    return starts, ends, owners(starts, offsets)


def owners(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of the text that holds each byte position."""
    return np.searchsorted(offsets, positions, "right") - 1


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the lines that newlines separate, empty lines included."""
    breaks = np.flatnonzero(data == 0x0A)
    broken, texts = owners(breaks, offsets), np.arange(len(offsets) - 1)
    starts, text = np.concatenate((offsets[:-1], breaks + 1)), np.concatenate((texts, broken))
    ends = np.concatenate((offsets[1:], breaks))
    order = np.lexsort((starts, text))
    return starts[order], ends[np.lexsort((ends, text))], text[order]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        factors = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers[name]


class SpanHashes:
    """64-bit hashes of any spans of an array of bytes or of 64-bit items, each in constant time after one pass.

    Equal spans have equal hashes wherever they lie. Callers that need certainty compare the bytes.
    """

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        self._up = up = _power_table("up", _BASE, size)
        self._down = _power_table("down", pow(_BASE, -1, 2**64), size)
        self._sums = np.zeros(size, np.uint64)
        items = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(items * up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def without(self, starts: np.ndarray, ends: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """Hashes of the spans without one item each, equal to those of the same items side by side."""
        before = (self._sums[left_out] - self._sums[starts]) * self._down[starts]
        after = (self._sums[ends] - self._sums[left_out + 1]) * self._down[left_out + 1]
        return mix(before + after * self._up[left_out - starts])

    def rolling(self, width: int) -> np.ndarray:
        """Unfinished hashes (only their high bits are even) of the `width` bytes at each place that has them."""
        count = max(len(self._sums) - width, 0)
        return (self._sums[width:] - self._sums[:count]) * self._down[:count]


def window_hashes(items: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` consecutive items of one text, and where each window starts."""
    count = len(items) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + items[k:k + count]
    whole = np.flatnonzero(text[:count] == text[width - 1:])
    return mix(total[whole]), whole


def count_by_text(text: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(text, minlength=texts).astype(np.int64)
