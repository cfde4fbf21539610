"""Words of whole Arrow text columns as 64-bit numbers, without a Python loop over texts.

A word is a run of bytes other than the ASCII white space 0x09-0x0D and 0x20;
A-Z count as a-z. The hash of a word is a polynomial over its bytes, so one
multiplication and one segmented sum hash every word of a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_rng = np.random.default_rng(20240501)
_STEP = np.uint64(0x9E3779B97F4A7C13)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_BYTE_CODE[_SPACE] = 0

#: Separators that leave words of letters only: every ASCII byte but A-Z and a-z.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[ord("A"):ord("Z") + 1] = False
NOT_LETTERS[ord("a"):ord("z") + 1] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        size = max(size, CHUNK_BYTES)
        for k, step in enumerate((_STEP, _STEP_INVERSE)):
            factors = np.full(size, step, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def utf8_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``limit`` bytes; null is empty.

    A row is never cut, so a longer text makes a longer chunk.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start byte of every word, and the number of words before each row's start (and after the last)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = separators[data]
    begins = ~space
    begins[1:] &= space[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = ~space[first]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of the word at each start."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(data))
    return mix(np.add.reduceat(_BYTE_CODE[data] * power[:len(data)], starts) * inverse[starts])


def hash_prefixes(data: np.ndarray, starts: np.ndarray, separators: np.ndarray,
                  lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of the whole word at each start and of its first bytes; a shorter word stands for itself."""
    if not len(starts):
        return [np.zeros(0, np.uint64)] * (1 + len(lengths))
    power, inverse = _power_tables(len(data))
    codes = np.where(separators, np.uint64(0), _BYTE_CODE)[data] * power[:len(data)]
    inside = codes != 0
    inside[starts] = False  # a prefix ends where the next word begins
    total, alive = codes[starts], np.ones(len(starts), bool)
    hashes = [mix(np.add.reduceat(codes, starts) * inverse[starts])]
    for k in range(1, max(lengths)):
        at = np.minimum(starts + k, len(data) - 1)
        alive &= inside[at] & (starts + k < len(data))
        total = total + np.where(alive, codes[at], np.uint64(0))
        if k + 1 in lengths:
            hashes.append(mix(total * inverse[starts] + np.uint64(k)))
    return hashes


def word_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, word offsets of the rows) for runs of rows."""
    for row, data, offsets in utf8_chunks(column, limit):
        starts, bounds = find_words(data, offsets)
        yield row, hash_words(data, starts), bounds
