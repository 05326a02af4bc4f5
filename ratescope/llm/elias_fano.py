"""Elias-Fano coding of ascending integers with constant-time access.

Each value is split: its low bits are packed side by side, and its high part is written in
unary, so ``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each. The place of every
64th one in the unary part is kept, from which ``select`` finds any value without decoding others.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 64
_HEAD = np.dtype([("n", "<u8"), ("low_bits", "<u8"), ("high_words", "<u8")])


class EliasFano:
    """Ascending unsigned integers; ``values[i]`` takes a number or an array of places."""

    def __init__(self, n: int, low_bits: int, high: np.ndarray, samples: np.ndarray, low: np.ndarray):
        self.n, self.low_bits, self.high, self.samples, self.low = n, low_bits, high, samples, low

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        most = int(values[-1]) if n else 0
        bits = min(56, max(0, (most // max(n, 1)).bit_length() - 1))
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        flags = np.zeros((int(ones[-1]) // 64 + 1) * 64 if n else 0, np.uint8)
        flags[ones] = 1
        high = np.packbits(flags, bitorder="little").view("<u8")
        shifts = np.arange(bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        return cls(n, bits, high, ones[::SAMPLED].astype("<u4" if n == 0 or ones[-1] < 1 << 32 else "<u8"),
                   np.concatenate((low, np.zeros(8, np.uint8))))

    def to_bytes(self) -> bytes:
        head = np.array([(self.n, self.low_bits, len(self.high))], _HEAD)
        return b"".join(part.tobytes() for part in (head, self.high, self.samples, self.low))

    @classmethod
    def from_bytes(cls, data: memoryview | bytes) -> tuple[EliasFano, int]:
        """The sequence at the start of ``data`` and the number of bytes it takes; nothing is copied."""
        n, bits, words = (int(v) for v in np.frombuffer(data, _HEAD, 1)[0])
        at = _HEAD.itemsize
        high = np.frombuffer(data, "<u8", words, at)
        at += high.nbytes
        samples = np.frombuffer(data, "<u4" if words * 64 <= 1 << 32 else "<u8", -(-n // SAMPLED), at)
        at += samples.nbytes
        low = np.frombuffer(data, np.uint8, -(-n * bits // 8) + 8, at)
        return cls(n, bits, high, samples, low), at + low.nbytes

    def select(self, places: np.ndarray) -> np.ndarray:
        """Bit positions of the ones number ``places`` in the unary part."""
        start = self.samples[places // SAMPLED].astype(np.int64)
        left, word = places % SAMPLED, start >> 6
        bits = self.high[word] >> (start & 63).astype(np.uint64) << (start & 63).astype(np.uint64)
        have = np.bitwise_count(bits).astype(np.int64)
        on = np.flatnonzero(left >= have)
        while len(on):
            left[on] -= have[on]
            word[on] += 1
            bits[on] = self.high[word[on]]
            have[on] = np.bitwise_count(bits[on])
            on = on[left[on] >= have[on]]
        at = np.zeros(len(places), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the word around the wanted one
            half = bits & np.uint64((1 << width) - 1)
            ones = np.bitwise_count(half).astype(np.int64)
            up = left >= ones
            left -= np.where(up, ones, 0)
            at += np.where(up, width, 0)
            bits = np.where(up, bits >> np.uint64(width), half)
        return word * 64 + at

    def __getitem__(self, places):
        many = np.atleast_1d(np.asarray(places, np.int64))
        if len(many) and (many.min() < 0 or many.max() >= self.n):
            raise IndexError("place outside the sequence")
        high = (self.select(many) - many).astype(np.uint64) << np.uint64(self.low_bits)
        bit = many * self.low_bits
        low = np.zeros(len(many), np.uint64)
        for i in range(8):
            low |= self.low[(bit >> 3) + i].astype(np.uint64) << np.uint64(8 * i)
        found = high | low >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)
        return found if np.ndim(places) else int(found[0])

    def __len__(self) -> int:
        return self.n
