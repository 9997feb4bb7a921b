"""Texts cut into hashed words, a whole Arrow batch at a time.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased. Each becomes a 64-bit polynomial hash, computed for all words of
a batch at once from its byte buffer, so no Python code runs per word. "Units" are whatever
the caller cuts the bytes into: documents or lines. A null text is an empty unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; working memory is about 40 times this, or 40 times the longest text.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_IN_WORD = _VALUES != 0


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended when a longer slice comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class Hashes(NamedTuple):
    """values[bounds[i]:bounds[i + 1]] belong to unit i, in text order."""

    values: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, unit: int) -> np.ndarray:
        return self.values[self.bounds[unit] : self.bounds[unit + 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offset of each text in them."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text (one row at least)."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        start = 0
        while start < len(ends) - 1:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Hashes:
    """The words of each unit data[offsets[i]:offsets[i + 1]]."""
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Hashes(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    up, down = _Powers.upto(len(data))
    sums = np.add.reduceat(_VALUES[data] * up[: len(data)], starts)
    return Hashes(mix(sums * down[starts]), np.searchsorted(starts, offsets))


def shingles(words: Hashes, size: int, whole_if_short: bool = False) -> Hashes:
    """Hashes of each run of ``size`` words inside a unit.

    A unit with fewer words has none, or with ``whole_if_short`` its whole sequence as one.
    """
    values, bounds = words
    counts = np.diff(bounds)

    def runs(starts: np.ndarray, length: int) -> np.ndarray:
        out = np.full(len(starts), length, np.uint64)
        for k in range(length):
            out = out * np.uint64(_BASE) + values[starts + k]
        return mix(out)

    valid = np.ones(len(values), bool)
    for k in range(1, size):
        valid[bounds[1:][counts >= k] - k] = False
    full = runs(np.flatnonzero(valid), size)
    made = np.maximum(counts - size + 1, (counts > 0) if whole_if_short else 0)
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    if not whole_if_short or not ((counts > 0) & (counts < size)).any():
        return Hashes(full, out_bounds)
    out, is_full = np.zeros(out_bounds[-1], np.uint64), np.ones(out_bounds[-1], bool)
    for length in range(1, size):
        units = np.flatnonzero(counts == length)
        out[out_bounds[units]] = runs(bounds[units], length)
        is_full[out_bounds[units]] = False
    out[is_full] = full
    return Hashes(out, out_bounds)
