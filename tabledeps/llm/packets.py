"""Blocks of documents, and compressed questions from blocks to ranges of keys.

Counting something about every word or window of a large corpus needs a
shuffle of more keys than the corpus has bytes if each key is a row.  Here a
block of documents sends its distinct keys sorted and delta-coded, cut into
ranges of the key space (slices).  A slice sees the keys of all blocks, and
answers each block with one value a key, in the order of the question.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 5 << 20
TEXT_LEVEL = 6
SLICE_BYTES = 24 << 20
PACKET = "slice long, block long, keys binary, extra binary"
PACKET_ARROW = pa.schema([("slice", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("extra", pa.binary())])


def to_payload(table: pa.Table, level: int = 1) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", level))) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def from_payload(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all().combine_chunks()


def in_blocks(batches: Iterator[pa.RecordBatch], text_col: str, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, pa.Table]]:
    """Number, bytes of text and rows of blocks of about ``block_bytes``; a longer text makes a block of its own."""
    base, number = TaskContext.get().partitionId() << 32, 0
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(text_col)).fill_null(0).to_numpy(zero_copy_only=False)
        at = 0
        while at < len(lengths):
            upto = np.cumsum(lengths[at:])
            n = int(np.searchsorted(upto, block_bytes - size, side="right"))
            if n == 0 and not held:
                n = 1
            if n:
                held.append(batch.slice(at, n))
                size += int(upto[n - 1])
                at += n
            if at < len(lengths) or size >= block_bytes:
                yield base + number, size, pa.Table.from_batches(held)
                held, size, number = [], 0, number + 1
    if held:
        yield base + number, size, pa.Table.from_batches(held)


def pack_blocks(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Pack all rows into blocks of about 5 MB of text: ``block, n_bytes, payload``.

    Save the result before use: the numbers of the blocks hold for the written
    table only.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, size, rows in in_blocks(batches, text_col):
            yield pa.RecordBatch.from_pydict({"block": [number], "n_bytes": [size], "payload": [to_payload(rows, TEXT_LEVEL)]}, schema=schema)

    schema = pa.schema([("block", pa.int64()), ("n_bytes", pa.int64()), ("payload", pa.binary())])
    return docs.mapInArrow(pack, "block long, n_bytes long, payload binary")


def slice_bits(blocks: DataFrame, keys_a_byte: float = 1.0) -> tuple[int, int]:
    """Bits that number the slices, so that one slice fits a task, and the bytes of all texts."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(1, int(total * keys_a_byte) // SLICE_BYTES).bit_length(), total


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress integers; bytes of equal weight lie together, so that small numbers cost little."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_numbers(payload: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(payload), dtype=np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def pack_keys(keys: np.ndarray) -> bytes:
    """Compress sorted 64-bit keys by their differences."""
    return pack_numbers(np.diff(keys, prepend=np.zeros(1, dtype=np.uint64)))


def unpack_keys(payload: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(payload, np.uint64), dtype=np.uint64)


def slices_of(keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """``(slice, from, to)`` of each non-empty range of sorted ``keys`` by their top ``bits``."""
    edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.append(edges, len(keys))
    for i in np.flatnonzero(np.diff(edges)):
        yield int(i), int(edges[i]), int(edges[i + 1])


def packets(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, PACKET_ARROW.types)], schema=PACKET_ARROW)
