"""Ascending integers in little more than two bits each plus their low bits.

The low bits of every number are stored as they are.  The high parts never
fall, so number ``i`` with high part ``h`` sets bit ``h + i`` of one bit row.
The places of every ``SAMPLED``-th set bit are kept, so one number is found by
counting set bits from the nearest sample; no table of whole numbers is kept.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLED = 64
_HEAD = struct.Struct("<QIBxxx")
_SCAN_BYTES = 64


class EliasFano:
    """Reads numbers from the bytes that ``encode`` made."""

    def __init__(self, data: bytes | memoryview, at: int = 0):
        self.count, high_bytes, self.low_bits = _HEAD.unpack_from(data, at)
        raw, at = np.frombuffer(data, np.uint8), at + _HEAD.size
        parts = []
        for size in ((self.count * self.low_bits + 7) // 8, high_bytes, 4 * -(-self.count // SAMPLED)):
            parts.append(raw[at:at + size])
            at += size
        self.low, self.high, samples = parts
        self.samples = np.frombuffer(samples.tobytes(), "<u4")
        self.end = at

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """``values`` are ascending unsigned 64-bit integers; equal ones may follow each other."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        row = np.zeros(places[-1] + 1 if count else 0, np.uint8)
        row[places] = 1
        high = np.packbits(row, bitorder="little")
        return b"".join([_HEAD.pack(count, len(high), low_bits), low.tobytes(), high.tobytes(),
                         places[::SAMPLED].astype("<u4").tobytes()])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        place = int(self.samples[i // SAMPLED])
        left, byte = i % SAMPLED + 1, place // 8
        bits = np.unpackbits(self.high[byte:byte + _SCAN_BYTES], bitorder="little")
        bits[:place % 8] = 0
        while (found := int(bits.sum())) < left:
            left, byte = left - found, byte + _SCAN_BYTES
            bits = np.unpackbits(self.high[byte:byte + _SCAN_BYTES], bitorder="little")
        high = 8 * byte + int(np.flatnonzero(bits)[left - 1]) - i
        first = i * self.low_bits
        low = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | low >> first % 8 & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        """Every number, in order."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
        low = bits.reshape(self.count, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)
        high = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        return high + low.sum(axis=1, dtype=np.uint64)
