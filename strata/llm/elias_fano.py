"""Elias-Fano lists: non-decreasing whole numbers in about 2 + log2(largest / count) bits each.

The low bits of each number are stored as they are. The high bits are stored in unary: number i
with high part h sets bit h + i, so the place of the i-th set bit gives its high part back.
Places of every 256th set bit are kept too, so one number is read without scanning the list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLED = 256


@dataclass
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.int64)
        count = len(numbers)
        if not count:
            return cls(0, 0, b"", b"", b"")
        if numbers[0] < 0 or (np.diff(numbers) < 0).any():
            raise ValueError("the numbers must not be negative nor fall")
        low_bits = max(0, (int(numbers[-1]) // count).bit_length() - 1)
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        places = (numbers >> low_bits) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(
            count,
            low_bits,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            places[::SAMPLED].astype("<u4").tobytes(),
        )

    def __len__(self) -> int:
        return self.count

    def _low(self, first: int, last: int) -> np.ndarray:
        begin, end = first * self.low_bits, last * self.low_bits
        held = np.frombuffer(self.low, np.uint8)[begin // 8 : (end + 7) // 8]
        bits = np.unpackbits(held, bitorder="little")[begin % 8 : begin % 8 + end - begin]
        return bits.reshape(last - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """Number i, from the set bits that follow the last sampled place before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place = int(np.frombuffer(self.samples, "<u4")[i // SAMPLED])
        left, high = i % SAMPLED, np.frombuffer(self.high, np.uint8)
        at, skip = place // 8, place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(high[at : at + 64], bitorder="little")[skip:]) + skip
            if left < len(ones):
                return (8 * at + int(ones[left]) - i << self.low_bits) + int(self._low(i, i + 1)[0])
            left, at, skip = left - len(ones), at + 64, 0

    def all(self) -> np.ndarray:
        if not self.count:
            return np.zeros(0, np.int64)
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (places - np.arange(self.count) << self.low_bits) + self._low(0, self.count)
