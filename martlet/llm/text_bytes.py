"""Vectorised views of text columns: UTF-8 bytes, words as 64-bit hashes, hash samples.

The operators that run in Python workers read the Arrow buffers of a text column as they
are, so that no Python string is made for a text and memory stays bounded by a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

_PRIME = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_PRIME, -1, 1 << 64)


def _word_bytes() -> np.ndarray:
    """Byte -> its lower-case form in a word, 0 for bytes that separate words."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 0x80 or chr(b).isalnum():
            table[b] = ord(chr(b).lower()) if b < 0x80 else b
    return table


WORD_BYTES = _word_bytes()


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column as (bytes, row offsets); nulls count as empty.

    A chunk ends before it would pass `limit` bytes, but holds at least one whole row.
    """
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(ends, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_PRIME, _INVERSE)):
            steps = np.full(max(size, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, first byte) of every word; words are runs of letters, digits and
    non-ASCII characters, ASCII letters in lower case. Equal words hash alike anywhere."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    lower = WORD_BYTES[data]
    inside = lower != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    fresh = offsets[:-1][offsets[:-1] < len(data)]
    begins[fresh] = inside[fresh]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    powers, inverse = _power_tables(len(data))
    sums = np.add.reduceat(lower * powers[: len(data)], starts)
    return mix(sums * inverse[starts]), np.searchsorted(offsets, starts, "right") - 1, starts


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most `size` rows, chosen by the hash of `key`: the same rows on every run,
    whatever the partitioning."""
    return rows.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(size)


def fold(key, folds: int):
    """CRC-32 of the key as text, modulo `folds`: a stable split into training parts."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def unused(documents: DataFrame, name: str) -> str:
    """A column name like `name` that `documents` doesn't have."""
    taken = {column.lower() for column in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name
