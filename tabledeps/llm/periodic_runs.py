"""Runs of words that repeat with a fixed period, such as a line or a table row pasted many times.

A run is a stretch of words in which words one period apart are equal, and
which no neighbouring word continues.  Short periods are found by comparing
words at each distance.  Longer ones are found at dyadic scales with string
synchronising sets: of the word sequences of one length that start near each
other, the one with the smallest hash selects its position, so equal contexts
select equal positions.  Two selected positions with equal contexts propose
their distance as a period.  Highly periodic regions select no position; the
runs found at smaller scales mark them, and where two of them with the same
period meet, their shift proposes the missing periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabledeps.llm.words import flat_ranges, in_chunks, join_words, mix, split_words

FIRST_SCALE = 8
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_MIXER = np.uint64(0x9E3779B97F4A7C15)
# The two largest primes below 2^31, and a base for each.
_PRIMES = np.array([[2147483647], [2147483629]], dtype=np.uint64)
_BASES = (1103515245, 1566083941)


class _Prefixes:
    """Compares stretches of a sequence by polynomial hashes modulo two primes."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.power = np.ones((2, n + 1), dtype=np.uint64)
        filled = 1
        while filled <= n:
            step = np.array([[pow(b, filled, int(p[0]))] for b, p in zip(_BASES, _PRIMES)], dtype=np.uint64)
            more = min(filled, n + 1 - filled)
            self.power[:, filled : filled + more] = self.power[:, :more] * step % _PRIMES
            filled += more
        self.sums = np.zeros((2, n + 1), dtype=np.uint64)
        np.cumsum(values % _PRIMES * self.power[:, :-1] % _PRIMES, axis=1, out=self.sums[:, 1:])

    def equal(self, one: np.ndarray, two: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches of ``length`` from ``one`` and from ``two``, which is not before it, are equal."""
        left = (self.sums[:, one + length] - self.sums[:, one]) % _PRIMES * self.power[:, two - one] % _PRIMES
        return (left == (self.sums[:, two + length] - self.sums[:, two]) % _PRIMES).all(axis=0)

    def _longest(self, limit: np.ndarray, same) -> np.ndarray:
        length = np.zeros(len(limit), dtype=np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            tried = length + step
            ok = tried <= limit
            ok[ok] = same(ok, tried[ok])
            length[ok] = tried[ok]
        return length

    def runs(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Rows ``start, end, period`` of the longest stretches around ``at`` in which words a period apart are equal."""
        two = at + period
        after = self._longest(self.sums.shape[1] - 1 - two, lambda ok, n: self.equal(at[ok], two[ok], n))
        before = self._longest(at, lambda ok, n: self.equal(at[ok] - n, two[ok] - n, n))
        return np.stack([at - before, two + after, period], axis=1)


def _only_runs(found: list[np.ndarray], shortest: int) -> np.ndarray:
    """Each stretch once, with its smallest period, if it holds two periods and ``shortest`` words."""
    runs = np.concatenate(found)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(2 * runs[:, 2], shortest)]
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _close_runs(values: np.ndarray, period: int) -> np.ndarray:
    """All runs with one short period."""
    same = np.flatnonzero(values[:-period] == values[period:])
    first = np.flatnonzero(np.diff(same, prepend=-2) > 1)
    start, last = same[first], same[np.append(first[1:], len(same)) - 1] if len(same) else same
    long = last - start + 1 >= period
    return np.stack([start[long], last[long] + 1 + period, np.full(int(long.sum()), period)], axis=1)


def _selected(at_scale: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions that select themselves: of the hashes from here to one scale on, the first or the last is the smallest."""
    hashes = at_scale.copy()
    if len(periodic):
        cover = np.zeros(len(hashes) + 1, dtype=np.int32)
        np.add.at(cover, np.minimum(periodic[:, 0], len(hashes)), 1)
        np.add.at(cover, np.minimum(periodic[:, 1] - scale + 1, len(hashes)), -1)
        hashes[np.cumsum(cover[:-1]) > 0] = _NONE
    least, width = hashes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NONE) & ((least == hashes[:-scale]) | (least == hashes[scale:])))


def _distances(context: np.ndarray, place: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places with equal contexts whose distance is from ``low`` to below ``high``, and the distances.

    Contexts hold two thirds of ``low`` words.  Where those of two places with
    the same distance overlap, both lie in one run, and the first is enough.
    """
    order = np.argsort(context, kind="stable")
    context, place = context[order], place[order]
    repeated = np.zeros(len(context), dtype=bool)
    repeated[1:] = context[1:] == context[:-1]
    repeated[:-1] |= repeated[1:]
    context, place = context[repeated], place[repeated]
    at, distance, step = [], [], 1
    while step < len(place):
        apart = place[step:] - place[:-step]
        near = (context[step:] == context[:-step]) & (apart < high)
        if not near.any():
            break
        near &= apart >= low
        at.append(place[:-step][near])
        distance.append(apart[near])
        step += 1
    empty = [np.zeros(0, dtype=np.int64)]
    at, distance = np.concatenate(at or empty), np.concatenate(distance or empty)
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    new = (np.diff(distance, prepend=-1) != 0) | (np.diff(at, prepend=0) > 2 * low // 3)
    return at[new], distance[new]


def _shifts(periodic: np.ndarray, prefixes: _Prefixes, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that two touching regions with the same short period and the same words propose."""
    order = np.lexsort((periodic[:, 0], periodic[:, 2]))
    one, two = periodic[order[:-1]], periodic[order[1:]]
    meet = (one[:, 2] == two[:, 2]) & (two[:, 0] <= one[:, 1])
    one, two = one[meet], two[meet]
    short = one[:, 2]
    which, shift = np.repeat(np.arange(len(one)), short), flat_ranges(np.zeros_like(short), short)
    same = prefixes.equal(one[which, 0], two[which, 0] + shift, short[which])
    which, shift = which[same], shift[same]
    one, two, short = one[which], two[which], short[which]
    first = low + (two[:, 0] + shift - one[:, 0] - low) % short
    times = np.maximum(-(-(np.minimum(high, two[:, 1] - one[:, 0]) - first) // short), 0)
    which = np.repeat(np.arange(len(one)), times)
    period = first[which] + flat_ranges(np.zeros_like(times), times) * short[which]
    return np.maximum(one[which, 0], two[which, 0] - period), period


def find_runs(values: np.ndarray, longest: int | None = None, shortest: int = 12) -> np.ndarray:
    """Rows ``start, end, period`` of all runs of at least ``shortest`` (8 or more) of the ``values``, by start and period.

    ``longest`` may bound the length of a run.
    """
    longest = min(len(values), longest or len(values))
    close = [_close_runs(values, p) for p in range(1, min(3 * FIRST_SCALE, longest // 2 + 1))]
    runs = _only_runs([np.zeros((0, 3), dtype=np.int64), *close], FIRST_SCALE)
    if longest >= 6 * FIRST_SCALE:
        prefixes, at_scale, scale = _Prefixes(values), values, 1
        double = lambda h, n: mix(h[:-n] * _MIXER + h[n:])
        while 6 * scale <= longest:
            if scale >= FIRST_SCALE:
                low, high = 3 * scale, 6 * scale
                periodic = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
                context = double(at_scale, scale)
                place = _selected(at_scale, scale, periodic)
                place = place[place < len(context)]
                proposed = [_distances(context[place], place, low, high)]
                periodic = periodic[periodic[:, 1] - periodic[:, 0] >= low]
                if len(periodic) > 1:
                    proposed.append(_shifts(periodic, prefixes, low, high))
                at, period = (np.concatenate(p) for p in zip(*proposed))
                if len(at):
                    runs = _only_runs([runs, prefixes.runs(at, period)], FIRST_SCALE)
            at_scale, scale = double(at_scale, scale), 2 * scale
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, runs, collapsed_text`` for every row of ``docs``.

    ``runs`` holds ``start, length, period`` of every run of at least
    ``shortest`` (8 or more) words and two periods, by start and period; words
    count from 0.  ``collapsed_text`` holds the words outside of runs and the
    first period of each run, joined by one space; a word that another run
    repeats is left out as well.

    A null, empty or blank text has no runs and an empty collapsed text.
    Repeated rows and null ids are treated like others, other columns are
    ignored, and an empty table gives no rows.  Words are compared by 64-bit
    hashes.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            words = split_words(batch.column(1))
            counts, n = np.diff(words.first), len(words.start)
            # A value of its own ends every text, so that no run leaves its text.
            text_of = np.repeat(np.arange(len(counts)), counts)
            values = np.empty(n + len(counts), dtype=np.uint64)
            values[np.arange(n) + text_of] = words.hashes
            values[words.first[1:] + np.arange(len(counts))] = mix(np.arange(1, len(counts) + 1, dtype=np.uint64) + _MIXER)
            runs = find_runs(values, int(counts.max(initial=0)), shortest)
            of = np.searchsorted(words.first[1:] + np.arange(len(counts)), runs[:, 0])
            start, end = runs[:, 0] - of, runs[:, 1] - of
            cover = np.zeros(n + 1, dtype=np.int64)
            np.add.at(cover, start + runs[:, 2], 1)
            np.add.at(cover, end, -1)
            columns = [pa.array(c) for c in (start - words.first[of], end - start, runs[:, 2])]
            offsets = pa.array(np.searchsorted(of, np.arange(len(counts) + 1)), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(run)))
            texts = join_words(words, np.cumsum(cover)[:-1] == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, texts], names=[id_col, "runs", "collapsed_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        collapse, f"`{id_col}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    )
