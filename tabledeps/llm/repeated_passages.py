"""Removal of word passages that occur more than once in a corpus.

A window is a run of ``window`` consecutive words of one text.  Every word
covered by a window whose word sequence also starts elsewhere, in the same
text or in another, is removed.

The count of every window is first bounded from above with a count-min sketch:
each block of documents sketches its windows, and the sketches are merged by
ranges of cells.  Sketches are stored sparsely, so their size follows the
number of windows and their cells never fill up.  A window whose smallest cell
count is one is unique.  Only the others are grouped exactly, by a 128-bit
fingerprint of their word sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledeps.llm import packets as pk
from tabledeps.llm.words import flat_ranges, join_words, mix, span_hashes, split_words
from tabledeps.llm.workspace import save

SKETCH_ROWS = 2
CELLS_A_WINDOW_BITS = 4
_ROW = 1 << 40
_SECOND = np.uint64(0x2545F4914F6CDD1D)


class _Windows:
    """All windows of a block: the word at which each starts and its two fingerprints."""

    def __init__(self, block: pa.Table, window: int):
        docs = pk.from_payload(block["payload"][0].as_py())
        self.docs = docs
        self.words = words = split_words(docs["text"])
        self.at = flat_ranges(words.first[:-1], np.maximum(np.diff(words.first) - window + 1, 0))
        self.one = span_hashes(words.hashes, self.at, self.at + window)
        self.window = window

    def cells(self, row: int, cell_bits: int) -> np.ndarray:
        """The cell of every window in a row of the sketch, in the top bits."""
        free = np.uint64(64 - cell_bits)
        return (mix(self.one + np.uint64(row + 1) * _SECOND) >> free) << free

    def two(self, which: np.ndarray) -> np.ndarray:
        return span_hashes(mix(self.words.hashes ^ _SECOND), self.at[which], self.at[which] + self.window)

    def maybe_repeated(self, answers: dict[int, np.ndarray], cell_bits: int) -> np.ndarray:
        """Windows that the sketch counts more than once in every row."""
        left = np.arange(len(self.at))
        for row in range(SKETCH_ROWS):
            if not len(left):
                break
            cells, back = np.unique(self.cells(row, cell_bits), return_inverse=True)
            left = left[answers[row][back[left]]]
        return left


def _distinct(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct fingerprint pairs in order, the counts, and the place of every input pair among them."""
    order = np.lexsort((two, one))
    one, two = one[order], two[order]
    new = np.ones(len(one), dtype=bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    back = np.empty(len(one), dtype=np.int64)
    back[order] = np.cumsum(new) - 1
    return one[new], two[new], np.diff(np.append(np.flatnonzero(new), len(one))), back


def _answers(rows: pa.Table) -> dict[int, np.ndarray]:
    """Answers of one block, by the row of the sketch they belong to (the exact pass is the last)."""
    out: dict[int, list] = {}
    for at, bits, n in sorted(zip(rows["slice"].to_pylist(), rows["keys"].to_pylist(), rows["extra"].to_pylist())):
        flags = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=int.from_bytes(n, "little"))
        out.setdefault(at // _ROW, []).append(flags.astype(bool))
    return {row: np.concatenate(parts) for row, parts in out.items()}


def _answer(rows: pa.Table, sizes: list[int], repeated: np.ndarray) -> pa.Table:
    ends = np.cumsum([0, *sizes])
    return pk.packets(
        [
            (s, b, np.packbits(repeated[i:j]).tobytes(), int(j - i).to_bytes(8, "little"))
            for s, b, i, j in zip(rows["slice"].to_pylist(), rows["block"].to_pylist(), ends[:-1], ends[1:])
        ]
    )


def _merge_sketches(rows: pa.Table) -> pa.Table:
    """Add up a range of cells over all blocks and tell each block which of its cells count more than one."""
    cells = [pk.unpack_keys(k) for k in rows["keys"].to_pylist()]
    more = [np.unpackbits(np.frombuffer(e, dtype=np.uint8), count=len(c)) for e, c in zip(rows["extra"].to_pylist(), cells)]
    _, back = np.unique(np.concatenate(cells), return_inverse=True)
    counts = np.bincount(back, weights=1 + np.concatenate(more))
    return _answer(rows, [len(c) for c in cells], counts[back] > 1)


def _merge_windows(rows: pa.Table) -> pa.Table:
    """Group windows exactly and tell each block which of its windows start more than once."""
    one = [pk.unpack_keys(k) for k in rows["keys"].to_pylist()]
    rest = [np.frombuffer(e, dtype=np.uint8) for e in rows["extra"].to_pylist()]
    two = [r[: 8 * len(o)].view(np.uint64) for r, o in zip(rest, one)]
    more = [np.unpackbits(r[8 * len(o) :], count=len(o)) for r, o in zip(rest, one)]
    *_, back = _distinct(np.concatenate(one), np.concatenate(two))
    counts = np.bincount(back, weights=1 + np.concatenate(more))
    return _answer(rows, [len(o) for o in one], counts[back] > 1)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Return ``id, n_words, n_removed, kept_text`` for every row of ``docs``.

    ``kept_text`` holds the words that stay, unchanged and joined by one space.
    A null or empty text, or one without words, gives zeros and an empty text.
    Texts shorter than ``window`` words stay whole.  Repeated rows count as
    texts of their own, so their passages are repeated; null ids are allowed.
    An empty table gives an empty result.  Other columns are ignored.
    """
    blocks = save(pk.pack_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "blocks")
    bits, total = pk.slice_bits(blocks)
    cell_bits = min(64, max(bits, (total // 4).bit_length()) + CELLS_A_WINDOW_BITS)

    def sketch(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block = pa.Table.from_batches([batch.slice(i, 1)])
                number, windows, rows = block["block"][0].as_py(), _Windows(block, window), []
                for row in range(SKETCH_ROWS):
                    cells, counts = np.unique(windows.cells(row, cell_bits), return_counts=True)
                    for s, a, b in pk.slices_of(cells, bits):
                        rows.append((row * _ROW + s, number, pk.pack_keys(cells[a:b]), np.packbits(counts[a:b] > 1).tobytes()))
                yield from pk.packets(rows).to_batches()

    def suspects(block: pa.Table, answers: pa.Table) -> pa.Table:
        windows, rows = _Windows(block, window), []
        which = windows.maybe_repeated(_answers(answers), cell_bits)
        one, two, counts, _ = _distinct(windows.one[which], windows.two(which))
        for s, a, b in pk.slices_of(one, bits):
            extra = two[a:b].tobytes() + np.packbits(counts[a:b] > 1).tobytes()
            rows.append((SKETCH_ROWS * _ROW + s, block["block"][0].as_py(), pk.pack_keys(one[a:b]), extra))
        return pk.packets(rows)

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        windows, found = _Windows(block, window), _answers(answers)
        words = windows.words
        which = windows.maybe_repeated(found, cell_bits)
        if len(which):
            *_, back = _distinct(windows.one[which], windows.two(which))
            which = which[found[SKETCH_ROWS][back]]
        cover = np.zeros(len(words.start) + 1, dtype=np.int64)
        np.add.at(cover, windows.at[which], 1)
        np.add.at(cover, windows.at[which] + window, -1)
        gone = np.cumsum(cover)[:-1] > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        return pa.table(
            {
                "id": windows.docs["id"],
                "n_words": np.diff(words.first),
                "n_removed": np.diff(removed[words.first]),
                "kept_text": join_words(words, ~gone),
            }
        )

    first = (
        blocks.select("block", "payload").mapInArrow(sketch, pk.PACKET).groupBy("slice").applyInArrow(_merge_sketches, pk.PACKET)
    )
    first = save(first, "sketch")
    by_block = blocks.select("block", "payload").groupBy("block")
    second = by_block.cogroup(first.groupBy("block")).applyInArrow(suspects, pk.PACKET)
    second = second.groupBy("slice").applyInArrow(_merge_windows, pk.PACKET)
    id_type = docs.schema[id_col].dataType.simpleString()
    return by_block.cogroup(first.unionByName(second).groupBy("block")).applyInArrow(
        remove, f"id {id_type}, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("id", id_col)


def passages_removed(spark, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of the words that stay."""
    out = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
