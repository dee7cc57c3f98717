"""Hashes of words and of runs of consecutive words, for whole Arrow batches.

A word is a maximal run of characters other than ASCII white space (space and
the characters from tab to carriage return). Texts are hashed where they lie in
the Arrow buffer, a block of documents at a time, without creating a Python
object per word. Hashes have 64 bits: equal words and equal runs always get
equal hashes, and different ones collide with a chance near 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer document forms a block of its own.
BLOCK_BYTES = 400_000

_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1
_LOW = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _LOW.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each pair, independent of where the range lies."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(base, n + 1)[:n], out=sums[1:])
    inverse = _power_table(pow(base, -1, 2**64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's offset in them; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each text's first word (one more at the end)."""
    inside = ~_SPACE[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    before = np.ones(len(data), dtype=bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | fresh[:-1]))
    ends = np.flatnonzero(inside & (after | fresh[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more at the end)."""
    starts, ends, firsts = word_spans(data, offsets)
    if lower:
        data = _LOWER[data]
    return _range_hashes(_BYTE_VALUES[data], starts, ends, _BYTE_BASE), firsts


def hash_windows(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the index of the word it starts at."""
    lengths = np.diff(firsts)
    last = np.repeat(firsts[1:], lengths)
    starts = np.flatnonzero(np.arange(len(words)) + size <= last)
    return _range_hashes(words, starts, starts + size, _WORD_BASE), starts


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into blocks: first row, end row, bytes, offsets."""
    data, offsets = text_buffer(texts)
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, side="right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high
