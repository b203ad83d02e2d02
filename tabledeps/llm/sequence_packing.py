"""Packing tokenised documents into training sequences of fixed length.

Only the lengths decide how well pieces pack, and there are no more lengths than
tokens in a sequence.  So the plan is made from the histogram of lengths, by bin
completion: take the longest piece left, list the fillings of the room beside
it, and branch over them, pruning by the waste that the best packing so far
allows.  Taking the best filling each time gives the first packing.  A filling
is applied as often as the histogram allows.  Every piece then finds
its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabledeps.llm import byte_bpe
from tabledeps.llm.workspace import save

END_ID = 2
FILLINGS = 12
TRIES = 100
SEARCH_STEPS = 2000
_RANKS = 1 << 44


def fillings(counts: np.ndarray, room: int) -> Iterator[dict[int, int]]:
    """Ways to fill ``room`` with the lengths left, least waste first and long pieces first.

    The first has the least waste possible.  A filling to which another piece
    could be added, or in which one piece could give way to a longer one, is
    dominated and left out.  At most ``FILLINGS`` are listed, out of ``TRIES``.
    """
    lengths = [int(n) for n in np.flatnonzero(counts[1 : room + 1]) + 1]
    sums = [1]  # Bit s of sums[i] is set if the i shortest lengths can add up to s.
    for n in lengths:
        reached, left, step = sums[-1], min(int(counts[n]), room // n), 1
        while left:
            take = min(step, left)
            reached |= (reached << (n * take)) & ((1 << (room + 1)) - 1)
            left, step = left - take, 2 * step
        sums.append(reached)

    def exact(total: int, i: int, taken: dict[int, int]) -> Iterator[dict[int, int]]:
        if not total:
            yield taken
            return
        for j in range(bisect_right(lengths, total, 0, i) - 1, -1, -1):
            n = lengths[j]
            for k in range(min(int(counts[n]), total // n), 0, -1):
                if sums[j] >> (total - k * n) & 1:
                    yield from exact(total - k * n, j, taken | {n: k})

    def dominated(taken: dict[int, int], left: int) -> bool:
        longer = (n for m in (0, *taken) for n in lengths[bisect_right(lengths, m) : bisect_right(lengths, m + left)])
        return any(counts[n] > taken.get(n, 0) for n in longer)

    every = ((total, taken) for total in range(room, -1, -1) if sums[-1] >> total & 1 for taken in exact(total, len(lengths), {}))
    yield from islice((taken for total, taken in islice(every, TRIES) if not dominated(taken, room - total)), FILLINGS)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings ``(times, {length: pieces})`` that place every piece, in as few sequences as found.

    The search ends when the packing reaches the lower bound or after
    ``SEARCH_STEPS`` fillings beyond the first packing.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] = n
    weights = np.arange(capacity + 1)

    def bound(left: np.ndarray) -> int:
        large = int(left[capacity // 2 + 1 :].sum())
        return max(-(-int(left @ weights) // capacity), large)

    target, best, best_used, steps = bound(counts), None, None, 0
    path: list[tuple[int, dict[int, int]]] = []
    stack: list[tuple[np.ndarray, int, Iterator]] = []

    def options(left: np.ndarray) -> Iterator:
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        for taken in fillings(rest, capacity - longest):
            yield taken | {longest: taken.get(longest, 0) + 1}

    if not counts.any():
        return []
    stack.append((counts, 0, options(counts)))
    while stack:
        left, used, more = stack[-1]
        filling = next(more, None)
        if filling is None or (best is not None and steps > SEARCH_STEPS):
            stack.pop()
            if path:
                path.pop()
            continue
        steps += best is not None
        times = min(int(left[n]) // k for n, k in filling.items())
        rest = left.copy()
        for n, k in filling.items():
            rest[n] -= times * k
        now = used + times
        if best is not None and now + bound(rest) >= best_used:
            continue
        path.append((times, filling))
        if rest.any():
            stack.append((rest, now, options(rest)))
            continue
        best, best_used = list(path), now
        if now == target:
            break
        path.pop()
    return best


def _places(plan: list[tuple[int, dict[int, int]]], capacity: int) -> np.ndarray:
    """For each run of equal pieces: its first rank (by length), pieces a sequence, first sequence, offset, length."""
    rows, ranks, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for times, filling in plan:
        offset = 0
        for n, k in sorted(filling.items(), reverse=True):
            rows.append((n * _RANKS + ranks[n], k, sequence, offset, n))
            ranks[n] += times * k
            offset += n * k
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: str | None, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens; the first may be shorter.

    ``part`` and ``rank`` number the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_bpe.load(vocabulary)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        end = np.array([END_ID], dtype=np.uint32)
        for batch in batches:
            of, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.concatenate([tokenizer.encode(text.as_py() or "").astype("<u4"), end])
                stop = len(ids) % capacity or capacity
                start = number = 0
                while start < len(ids):
                    n = stop - start
                    rows.append((number, start, n, zlib.crc32(ids[start:stop]), part, int(seen[n])))
                    of.append(i)
                    seen[n] += 1
                    start, stop, number = stop, stop + capacity, number + 1
            ids = batch.column(0).take(pa.array(of, pa.int64()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=names)

    names = [id_col, "piece", "start", "length", "ids_crc32", "part", "rank"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long"
    )


def pack_sequences(
    docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens; one row a piece.

    A document is its byte-level BPE ids followed by an end id.  The words of
    special tokens are ordinary text.  ``vocabulary`` is a file of BPE ranks,
    by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.  A
    null or empty text is the end id alone.  Repeated rows and null ids are
    packed like others.  An empty table gives no rows.
    """
    pieces = save(token_pieces(docs, vocabulary, capacity, id_col, text_col), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    histogram = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(histogram, capacity), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy() + batch.column("length").to_numpy() * _RANKS
            first, each, sequence, offset, length = places[np.searchsorted(places[:, 0], rank, side="right") - 1].T
            new = [sequence + (rank - first) // each, offset + (rank - first) % each * length]
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(c, pa.int64()) for c in new)],
                names=[*(n for n in batch.schema.names if n != "rank"), "sequence_id", "offset"],
            )

    ranked = pieces.join(bases, ["length", "part"]).select(
        id_col, "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("base")).alias("rank")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return ranked.mapInArrow(
        place, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def documents_packed(spark, folder: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 1024 tokens."""
    return pack_sequences(spark.read.parquet(f"{folder}/documents.parquet"))
