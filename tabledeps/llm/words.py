"""Words of whole Arrow text columns as 64-bit hashes, computed on the UTF-8 bytes with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Hashes are polynomials over the bytes,
taken from running sums, so the cost depends on the number of bytes only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 512
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[0x41:0x5B] = _BYTE[0x61:0x7B]
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order-dependent hash of ``values[start:end]`` for every pair of positions."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(values) + 1)[start])


@dataclass
class Words:
    """Words of a column of texts; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash all words; ``lower`` treats A-Z as a-z."""
    data, offsets = text_bytes(texts)
    word = ~_SPACE[data]
    before = np.zeros_like(word)
    before[1:] = word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    start = np.flatnonzero(word & ~before)
    after = np.zeros_like(word)
    after[:-1] = word[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    after[edges] = False
    end = np.flatnonzero(word & ~after) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    table = _BYTE_LOWER if lower else _BYTE
    cuts = np.unique(np.searchsorted(start, np.arange(0, len(data) + CHUNK_BYTES, CHUNK_BYTES)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = start[a], end[b - 1]
        hashes[a:b] = span_hashes(table[data[low:high]], start[a:b] - low, end[a:b] - low)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hashes)


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    start, end = words.start[keep], words.end[keep]
    first = np.concatenate([[0], np.cumsum(keep)])[words.first]
    length = end - start + 1
    ends = np.concatenate([[0], np.cumsum(length)])
    data = np.full(int(ends[-1]), 0x20, dtype=np.uint8)
    from_word = np.zeros(len(words.data) + 1, dtype=np.int8)
    from_word[start] += 1
    from_word[end] -= 1
    inside = np.ones(len(data), dtype=bool)
    inside[ends[1:] - 1] = False
    data[inside] = words.data[np.cumsum(from_word[:-1], dtype=np.int8).astype(bool)]
    texts = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(ends[first]), pa.py_buffer(data))
    return pa.compute.utf8_rtrim(texts, " ").cast(pa.string())


def flat_ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i] .. start[i] + count[i] - 1`` for every ``i``, one after the other."""
    total = int(count.sum())
    return np.arange(total) + np.repeat(start - (np.cumsum(count) - count), count)


def in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of texts into smaller ones, so that arrays over all their bytes stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(at, CHUNK_ROWS)
