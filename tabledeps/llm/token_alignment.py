"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes.  Where tokens of both end at one byte, a
group ends, and all tokens of a group are linked.  The token ends of a block of
documents are merged along the merge path: binary searches on its diagonals cut
the merge into pieces of equal work that need nothing from each other.  A piece
finds the common ends within it; an end that falls on a cut is stitched from
the last token of one piece and the first of the next.

Links are counted over the whole corpus by the documents that hold them.
Groups repeat a lot, so a block keeps each distinct group once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledeps.llm import byte_bpe
from tabledeps.llm import packets as pk
from tabledeps.llm.words import flat_ranges, mix, span_hashes
from tabledeps.llm.workspace import save

PIECE = 1 << 16
BLOCK_BYTES = 2 << 20
SLICE_BYTES = 24 << 20


class Pieces:
    """A sentencepiece model; ``bytes_of`` holds what each id stands for in the text."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        name = self._model.id_to_piece
        ids = range(self._model.get_piece_size())
        self.bytes_of = [bytes([int(name(i)[3:5], 16)]) if self._model.is_byte(i) else name(i).replace("▁", " ").encode() for i in ids]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), dtype=np.uint32)


@lru_cache(maxsize=2)
def load_pieces(path: str | None = None) -> Pieces:
    """A sentencepiece model, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    return Pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def cut_merge(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two sorted arrays so that merging takes ``piece`` steps between cuts; of equal values ``a`` comes first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        earlier = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[earlier]] = middle[earlier] + 1
        high[open_[~earlier]] = middle[~earlier]
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both hold; both are sorted without repeats."""
    cut_a, cut_b = cut_merge(a, b, piece)
    in_a, in_b = [], []
    for i, j, to_i, to_j in zip(cut_a[:-1], cut_b[:-1], cut_a[1:], cut_b[1:]):
        if i and j < len(b) and a[i - 1] == b[j]:
            in_a.append([i - 1])
            in_b.append([j])
        values = np.concatenate([a[i:to_i], b[j:to_j]])
        order = np.argsort(values, kind="stable")
        same = np.flatnonzero(np.diff(values[order]) == 0)
        in_a.append(order[same] + i)
        in_b.append(order[same + 1] - (to_i - i) + j)
    empty = [np.zeros(0, dtype=np.int64)]
    return np.concatenate(in_a or empty), np.concatenate(in_b or empty)


class _Groups:
    """The distinct groups of a block and the links in them.

    ``keys`` are the distinct links, hashed and sorted, and ``key_a`` their ids of
    the first tokenizer.  Group ``i`` holds the links ``link_of[first[i] : first[i + 1]]``,
    each as often as ``times`` tells.
    """

    def __init__(self, sides: pa.Table):
        self.sides = sides.combine_chunks()
        (of_a, id_a, n_a), (of_b, id_b, n_b) = self._ids("a"), self._ids("b")
        first_b = np.searchsorted(of_b, np.arange(len(sides) + 1))
        partners = np.diff(first_b)[of_a]
        one, two = np.repeat(np.arange(len(of_a)), partners), flat_ranges(first_b[of_a], partners)
        self.first = np.searchsorted(of_a[one], np.arange(len(sides) + 1))
        self.times = n_a[one] * n_b[two]
        self.keys, at, self.link_of = np.unique(mix(id_a[one] << 32 | id_b[two]), return_index=True, return_inverse=True)
        self.key_a = id_a[one[at]]

    def _ids(self, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups and their distinct ids on one side, with the number of each."""
        lists = self.sides[side].combine_chunks()
        group = pa.compute.list_parent_indices(lists).to_numpy().astype(np.int64)
        found, n = np.unique(group << 32 | lists.flatten().to_numpy(), return_counts=True)
        return found >> 32, found & 0xFFFFFFFF, n

    def sums(self, of_link: np.ndarray) -> np.ndarray:
        """For every group the sum over its links."""
        return np.diff(np.append(0, np.cumsum(self.times * of_link[self.link_of]))[self.first])

    def lines(self) -> np.ndarray:
        """Every group as text, such as ``17,4|93``."""
        sides = [[",".join(map(str, ids)) for ids in self.sides[side].to_pylist()] for side in ("a", "b")]
        return np.array([f"{a}|{b}" for a, b in zip(*sides)], dtype=object)


def _encode(texts: pa.ChunkedArray, tokenizers: tuple) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For both tokenizers the ids of all texts, the byte offset after each token, and the number of tokens of each text."""
    lengths = [np.fromiter(map(len, t.bytes_of), dtype=np.int64) for t in tokenizers]
    ids, ends, counts, base = ([], []), ([], []), np.zeros((2, len(texts)), dtype=np.int64), 0
    for i, text in enumerate(texts):
        if not (text := text.as_py()):
            continue
        spaced = f" {text}".encode()
        found = tokenizers[0].encode(f" {text}"), tokenizers[1].encode(text)
        if all(b"".join(map(t.bytes_of.__getitem__, f.tolist())) == spaced for t, f in zip(tokenizers, found)):
            for side in (0, 1):
                ids[side].append(found[side])
                ends[side].append(base + np.cumsum(lengths[side][found[side]]))
                counts[side, i] = len(found[side])
            base += len(spaced)
    none = np.zeros(0, dtype=np.int64)
    return [(np.concatenate([none, *ids[s]]), np.concatenate([none, *ends[s]]), counts[s]) for s in (0, 1)]


def _align(docs: pa.Table, tokenizers: tuple) -> tuple[pa.Table, np.ndarray, pa.Table]:
    """The documents with their numbers of tokens and groups, the code of every group, and the distinct groups by code."""
    (a, end_a, n_a), (b, end_b, n_b) = _encode(docs["text"], tokenizers)
    last_a, last_b = common_ends(end_a, end_b)
    first_a, first_b = np.append(0, last_a + 1), np.append(0, last_b + 1)
    hashes = mix(span_hashes(mix(a), first_a[:-1], first_a[1:])) + span_hashes(mix(b), first_b[:-1], first_b[1:])
    _, where, code = np.unique(hashes, return_index=True, return_inverse=True)
    sides = {}
    for side, ids, first in (("a", a, first_a), ("b", b, first_b)):
        size = np.diff(first)[where]
        offsets = pa.array(np.append(0, np.cumsum(size)), pa.int32())
        sides[side] = pa.ListArray.from_arrays(offsets, pa.array(ids[flat_ranges(first[where], size)], pa.int32()))
    upto = np.searchsorted(last_a, np.cumsum(np.append(0, n_a)))
    docs = pa.table({"id": docs["id"], "n_a": n_a, "n_b": n_b, "n_groups": np.diff(upto)})
    return docs, code.astype(np.uint32), pa.table(sides)


_BLOCKS = "block long, docs binary, codes binary, groups binary"
_BLOCKS_ARROW = pa.schema([("block", pa.int64()), ("docs", pa.binary()), ("codes", pa.binary()), ("groups", pa.binary())])


class _Block:
    """A stored block of aligned documents."""

    def __init__(self, row: dict):
        self.number, self.docs = row["block"], pk.from_payload(row["docs"])
        self.codes = pk.unpack_numbers(row["codes"], np.uint32).astype(np.int64)
        self.groups = _Groups(pk.from_payload(row["groups"]))
        self.first = np.append(0, np.cumsum(self.docs["n_groups"].to_numpy()))

    def documents_by_link(self) -> np.ndarray:
        """How many documents hold each link."""
        first, size, links = self.groups.first, np.diff(self.groups.first), max(1, len(self.groups.keys))
        doc = np.repeat(np.arange(len(self.docs)), np.diff(self.first))
        doc, code = np.divmod(np.unique(doc * max(1, len(size)) + self.codes), max(1, len(size)))
        held = np.repeat(doc, size[code]) * links + self.groups.link_of[flat_ranges(first[code], size[code])]
        return np.bincount(np.unique(held) % links, minlength=len(self.groups.keys))

    def sums(self, of_link: np.ndarray) -> np.ndarray:
        """For every document the sum over the links of all its groups."""
        total = np.append(0, np.cumsum(self.groups.sums(of_link)[self.codes]))
        return np.diff(total[self.first])


def _ask(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block, rows = _Block(row), []
            n, keys = block.documents_by_link().astype(np.uint32), block.groups.keys
            for s, i, j in pk.slices_of(keys, bits):
                counts = pa.table({"n": n[i:j], "a": block.groups.key_a[i:j]})
                rows.append((s, block.number, pk.pack_keys(keys[i:j]), pk.to_payload(counts)))
            yield from pk.packets(rows).to_batches()


def _total(rows: pa.Table) -> pa.Table:
    """Add up a slice of links; every block learns the counts of its links, and block -1 holds the highest of each id."""
    keys = [pk.unpack_keys(k) for k in rows["keys"].to_pylist()]
    asked = pa.concat_tables([pk.from_payload(e) for e in rows["extra"].to_pylist()])
    _, where, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(at, weights=asked["n"].to_numpy()).astype(np.int64)
    number, ends = rows["slice"][0].as_py(), np.cumsum([0, *map(len, keys)])
    out = [(number, b, pk.pack_numbers(totals[at[i:j]]), b"") for b, i, j in zip(rows["block"].to_pylist(), ends[:-1], ends[1:])]
    highest = pa.table({"a": asked["a"].to_numpy()[where], "n": totals}).group_by("a").aggregate([("n", "max")])
    return pk.packets([*out, (number, -1, pk.to_payload(highest), b"")])


def _highest(totals: DataFrame) -> np.ndarray:
    """The highest count of each id of the first tokenizer; there are no more than its vocabulary holds."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("keys").to_pylist():
                yield from pk.from_payload(packed).select(["a", "n_max"]).to_batches()

    rows = totals.where("block = -1").select("keys").mapInArrow(unpack, "a long, n_max long")
    found = rows.groupBy("a").agg(F.max("n_max").alias("n")).toArrow()
    out = np.zeros(int(max(found["a"].to_numpy(), default=-1)) + 1, dtype=np.int64)
    out[found["a"].to_numpy()] = found["n"].to_numpy()
    return out


def align_tokenizers(
    docs: DataFrame, vocabulary: str | None = None, model: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every row of ``docs``.

    Tokenizer A is a byte-level BPE (``vocabulary``, a file of ranks), B a
    sentencepiece model (``model``); by default both lie in ``TOKENIZER_DIR``.
    A gets the text behind one space, as B adds one itself.  Strings of special
    tokens are ordinary text.

    ``groups`` lists the ids of both sides of every group, such as
    ``17,4|93;5|8,12``.  ``n_links`` counts the linked pairs of tokens.  The
    count of a pair of ids is the number of rows of ``docs`` that hold it linked:
    ``count_sum`` adds it up over the links, and ``n_best`` counts the links
    whose count no other partner of the same A id exceeds.

    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    all numbers are 0 and ``groups`` is empty.  Repeated rows count each, null
    ids are allowed, other columns are ignored, and an empty table gives no rows.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = byte_bpe.load(vocabulary), load_pieces(model)
        for number, _, rows in pk.in_blocks(batches, "text", BLOCK_BYTES):
            aligned, codes, groups = _align(rows, tokenizers)
            row = number, pk.to_payload(aligned), pk.pack_numbers(codes), pk.to_payload(groups)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _BLOCKS_ARROW.types)], schema=_BLOCKS_ARROW)

    def finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(rows.to_pylist()[0])
        parts = [pk.unpack_numbers(k, np.int64) for _, k in sorted(zip(answers["slice"].to_pylist(), answers["keys"].to_pylist()))]
        counts = np.concatenate([np.zeros(0, dtype=np.int64), *parts])
        lines = block.groups.lines()[block.codes]
        return pa.table(
            {
                "id": block.docs["id"],
                "n_a": block.docs["n_a"],
                "n_b": block.docs["n_b"],
                "n_groups": block.docs["n_groups"],
                "n_links": block.sums(np.ones_like(counts)),
                "n_best": block.sums((counts == highest[block.groups.key_a]).astype(np.int64)),
                "count_sum": block.sums(counts),
                "groups": pa.array([";".join(lines[i:j]) for i, j in zip(block.first[:-1], block.first[1:])], pa.string()),
            }
        )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = save(texts.mapInArrow(store, _BLOCKS), "aligned")
    size = blocks.agg(F.sum(F.octet_length("groups"))).first()[0] or 0
    bits = max(1, size // SLICE_BYTES).bit_length()
    totals = save(blocks.mapInArrow(lambda batches: _ask(batches, bits), pk.PACKET).groupBy("slice").applyInArrow(_total, pk.PACKET), "links")
    highest = _highest(totals)
    kind = docs.schema[id_col].dataType.simpleString()
    out = blocks.groupBy("block").cogroup(totals.where("block >= 0").groupBy("block")).applyInArrow(
        finish, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
    return out.withColumnRenamed("id", id_col)


def documents_aligned(spark, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of the groups."""
    out = align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
