"""Wavelet matrix: a compressed sequence that answers questions without being unpacked.

Each value is a code of a few bits. The first bit-plane holds the top bit of every code in
the order of the sequence; then the codes are parted, those with a 0 before those with a 1,
and the next plane holds their next bit in this new order, and so on. Counting the ones
before a place (rank) leads from one plane to the next and so gives the value at a place or
the number of times a value occurs; finding the n-th one or zero (select) leads back and
gives the places of a value.

Frequent values have small codes, so the first planes are nearly all zeros and pack well.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

BLOCK = 512  # bits between two stored counts of ones
WORDS = BLOCK // 64
HEADER = struct.Struct("<8sQQ")  # mark, length of the sequence, number of distinct values
MARK = b"WAVELET1"


class WaveletMatrix:
    """A sequence of unsigned 32-bit integers, as packed by `pack`."""

    def __init__(self, packed: bytes):
        data = zstandard.ZstdDecompressor().decompress(packed)
        mark, self.length, distinct = HEADER.unpack_from(data)
        if mark != MARK:
            raise ValueError("not a packed sequence")
        at = HEADER.size
        self.values = np.frombuffer(data, np.uint32, distinct, at)  # by code
        at += 4 * distinct
        self.bits = max(0, distinct - 1).bit_length()
        blocks = self.length // BLOCK + 1
        self.planes, self.before = [], []  # of each plane: words of bits, ones before each block
        for _ in range(self.bits):
            self.planes.append(np.frombuffer(data, "<u8", blocks * WORDS, at))
            at += 8 * blocks * WORDS
            self.before.append(np.frombuffer(data, np.uint32, blocks, at))
            at += 4 * blocks
        self.zeros = [self.length - self._rank(plane, np.array([self.length]))[0] for plane in range(self.bits)]

    def __len__(self) -> int:
        return self.length

    @staticmethod
    def pack(sequence: np.ndarray) -> bytes:
        """Compressed form of a sequence of integers from 0 to 2^32 - 1; it may be empty."""
        if len(sequence) and sequence.max() < 1 << 20:  # as token ids are: no need to sort them
            known, codes, counts = np.arange(sequence.max() + 1), sequence, np.bincount(sequence)
        else:
            known, codes, counts = np.unique(sequence, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        code = np.empty(len(known), np.uint16 if len(order) <= 1 << 16 else np.uint32)
        code[order] = np.arange(len(order))
        codes = code[codes]
        parts = [HEADER.pack(MARK, len(codes), len(order)), known[order].astype(np.uint32).tobytes()]
        padded = (len(codes) // BLOCK + 1) * BLOCK
        for bit in reversed(range(max(0, len(order) - 1).bit_length())):
            ones = (codes >> bit) & 1 == 1
            plane = np.zeros(padded // 8, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            plane[: len(packed)] = packed
            per_block = np.bitwise_count(plane.view("<u8")).reshape(-1, WORDS).sum(1, dtype=np.uint32)
            parts += [plane.tobytes(), (np.cumsum(per_block, dtype=np.uint32) - per_block).tobytes()]
            codes = np.concatenate([np.compress(~ones, codes), np.compress(ones, codes)])
        return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))

    def _rank(self, plane: int, places: np.ndarray) -> np.ndarray:
        """Number of ones before each place of a plane."""
        block, inside = np.divmod(places, BLOCK)
        words = self.planes[plane].reshape(-1, WORDS)[block]
        taken = np.clip(inside[:, None] - 64 * np.arange(WORDS), 0, 64).astype(np.uint64)
        mask = np.where(taken == 64, ~np.uint64(0), (np.uint64(1) << (taken & np.uint64(63))) - np.uint64(1))
        return self.before[plane][block].astype(np.int64) + np.bitwise_count(words & mask).sum(1, dtype=np.int64)

    def _select(self, plane: int, one: bool, numbers: np.ndarray) -> np.ndarray:
        """Place of the n-th one or zero of a plane, n from 0."""
        before = self.before[plane].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        block = np.searchsorted(before, numbers, "right") - 1
        bits = np.unpackbits(self.planes[plane].reshape(-1, WORDS)[block].view(np.uint8), axis=1, bitorder="little") == one
        return block * BLOCK + np.argmax(np.cumsum(bits, 1) > (numbers - before[block])[:, None], 1)

    def access(self, places: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        places = np.asarray(places, np.int64)
        if len(places) and not (0 <= places.min() and places.max() < self.length):
            raise IndexError("place outside the sequence")
        codes = np.zeros(len(places), np.int64)
        for plane in range(self.bits):
            ones = self._rank(plane, places)
            is_one = self._rank(plane, places + 1) > ones
            codes = codes * 2 + is_one
            places = np.where(is_one, self.zeros[plane] + ones, places - ones)
        return self.values[codes]

    def _range(self, value: int, start: int, end: int) -> tuple[list[bool], int, int]:
        """Bits of the value's code, and where its places in [start, end) lie after the last plane."""
        code = np.flatnonzero(self.values == value)
        if not len(code):
            return [], 0, 0
        path = [bool(code[0] >> bit & 1) for bit in reversed(range(self.bits))]
        for plane, one in enumerate(path):
            low, high = self._rank(plane, np.array([start, end]))
            start, end = (self.zeros[plane] + low, self.zeros[plane] + high) if one else (start - low, end - high)
        return path, int(start), int(end)

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value occurs in [start, end)."""
        _, low, high = self._range(value, start, self.length if end is None else end)
        return high - low

    def find(self, value: int) -> np.ndarray:
        """All places of a value, in order."""
        path, low, high = self._range(value, 0, self.length)
        places = np.arange(low, high)
        for plane in reversed(range(len(path))):
            places = self._select(plane, path[plane], places - self.zeros[plane] if path[plane] else places)
        return places

    def unpack(self) -> np.ndarray:
        """The whole sequence: the partings are undone from the last plane to the first."""
        codes = np.zeros(self.length, np.uint16 if self.bits <= 16 else np.uint32)
        for plane in reversed(range(self.bits)):
            ones = np.unpackbits(self.planes[plane].view(np.uint8), count=self.length, bitorder="little").view(bool)
            parted, codes = codes, np.empty_like(codes)
            codes[np.flatnonzero(~ones)] = parted[: self.zeros[plane]]
            codes[np.flatnonzero(ones)] = parted[self.zeros[plane] :] | codes.dtype.type(1 << (self.bits - 1 - plane))
        return self.values[codes] if self.length else np.zeros(0, np.uint32)
