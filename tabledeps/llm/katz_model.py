"""A word n-gram model with Katz backoff, trained on a corpus and applied to it.

Counts are discounted by Good-Turing estimates.  What the successors of a context
lose is given to the words never seen after it, in proportion to their probability
after the context without its first word, by a backoff weight that makes every
distribution sum to one.
Unigrams leave the same kind of rest to one class of unknown words.

The model is a set of tables partitioned by key.  Blocks of documents count
their runs of words of each length and learn the totals of just these keys; then
they score every word by the longest run that was seen.  For the longer ones they
ask for the backoff weights of their contexts.  No table of the model has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledeps.llm import packets as pk
from tabledeps.llm.words import mix, split_words
from tabledeps.llm.workspace import save

SMALL_COUNTS = 5
_LENGTH = 1 << 40
_END, _START = (np.uint64(h) for h in (0x454E44, 0x5354415254))


class _Tokens:
    """Words and ends of a block, with their training counts by distinct run of up to ``order`` words.

    ``runs`` has for each length the distinct keys, the token where each first
    ends, and the key that ends at each token.  ``contexts`` has the keys of the
    runs before each token, or of the start of the text.  Runs of at most
    ``skip`` words are left out of ``runs``.
    """

    def __init__(self, payload: bytes, order: int, skip: int = 0):
        self.docs = pk.from_payload(payload)
        words = split_words(self.docs["text"], lower=True)
        self.first = words.first + np.arange(len(words.first))
        word = np.insert(words.hashes, words.first[1:], _END)
        self.of = np.repeat(np.arange(len(self.docs)), np.diff(self.first))
        self.runs, self.contexts, run = [], [], word
        for longer in range(order):
            if longer:
                self.contexts.append(self.before(run, _START))
                run = mix(self.contexts[-1] * np.uint64(0x9E3779B97F4A7C15) + word)
            if longer >= skip:
                self.runs.append(np.unique(run, return_index=True, return_inverse=True))
        self.trained = self.docs["train"].to_numpy().astype(bool)

    def before(self, values: np.ndarray, start: np.generic) -> np.ndarray:
        """The value of the token before each one, and ``start`` for the first of a text."""
        out = np.empty_like(values)
        out[1:] = values[:-1]
        out[self.first[:-1]] = start
        return out

    def counts(self, at: np.ndarray, n: int) -> np.ndarray:
        """Twice the training count of each of ``n`` keys, and one more for those that other texts hold too."""
        trained = self.trained[self.of]
        counts = 2 * np.bincount(at, weights=trained, minlength=n).astype(np.uint64)
        counts[at[~trained]] |= np.uint64(1)
        return counts


def discounts(n: np.ndarray) -> np.ndarray:
    """Share that a count keeps, for counts 0 to 5, and what each larger count loses, from the number of keys by count.

    Good-Turing estimates, as Katz scales them.  Counts above 5 lose as
    much as 5 does, so that every context leaves something to unseen words.
    Where the numbers are too small for the estimates, every count loses a half.
    """
    r = np.arange(1, SMALL_COUNTS + 1)
    kept = 1 - 0.5 / r
    if (n[1 : SMALL_COUNTS + 2] > 0).all():
        rest = (SMALL_COUNTS + 1) * n[SMALL_COUNTS + 1] / n[1]
        if rest < 1:
            turing = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
            if ((turing > 0) & (turing < 1)).all():
                kept = turing
    return np.concatenate([[0], kept, [min(SMALL_COUNTS * (1 - kept[-1]), 0.9)]])


def _discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    small = kept[np.minimum(counts, SMALL_COUNTS).astype(np.int64)] * counts
    return np.where(counts > SMALL_COUNTS, counts - kept[-1], small)


def _count(batches: Iterator[pa.RecordBatch], bits: int, order: int, skip: int) -> Iterator[pa.RecordBatch]:
    """Training counts of the runs of more than ``skip`` and up to ``order`` words in each block."""
    for batch in batches:
        for number, payload in zip(batch.column("block").to_pylist(), batch.column("payload")):
            tokens, rows = _Tokens(payload.as_py(), order, skip), []
            for longer, (keys, _, at) in enumerate(tokens.runs, skip):
                counts = tokens.counts(at, len(keys))
                rows += [(longer * _LENGTH + s, number, pk.pack_keys(keys[a:b]), pk.pack_numbers(counts[a:b])) for s, a, b in pk.slices_of(keys, bits)]
            yield from pk.packets(rows).to_batches()


def _total(rows: pa.Table) -> pa.Table:
    """Add up the counts of a slice.

    Every block learns its totals and which keys occur outside of the training
    texts, and one block of each key that it owns the key.
    """
    keys = [pk.unpack_keys(k) for k in rows["keys"].to_pylist()]
    counts = np.concatenate([pk.unpack_numbers(e, np.uint64) for e in rows["extra"].to_pylist()])
    _, owner, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(at, weights=counts >> np.uint64(1)).astype(np.uint64)
    outside = np.bincount(at, weights=counts & np.uint64(1)) > 0
    owned = np.zeros(len(at), dtype=bool)
    owned[owner] = True
    slice_id, ends = rows["slice"][0].as_py(), np.cumsum([0, *map(len, keys)])
    out = [
        (slice_id, b, pk.pack_numbers(totals[at[i:j]]), np.packbits([owned[i:j], outside[at[i:j]]]).tobytes())
        for b, i, j in zip(rows["block"].to_pylist(), ends[:-1], ends[1:])
    ]
    by_count = np.bincount(np.minimum(totals, SMALL_COUNTS + 2).astype(np.int64), minlength=SMALL_COUNTS + 3)
    statistics = np.append(by_count, int(totals.sum())).astype(np.uint64)
    return pk.packets([*out, (slice_id, -1, pk.pack_numbers(statistics), b"")])


def _statistics(totals: DataFrame, order: int) -> np.ndarray:
    """For each length of runs, their number by count (0 to 6, and more), and the sum of the counts."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s, packed in zip(batch.column("slice").to_pylist(), batch.column("keys").to_pylist()):
                n = pk.unpack_numbers(packed, np.uint64).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"kind": np.full(len(n), s // _LENGTH), "at": np.arange(len(n)), "n": n})

    rows = totals.where("block = -1").select("slice", "keys").mapInArrow(unpack, "kind long, at long, n long")
    out = np.zeros((order, SMALL_COUNTS + 4), dtype=np.int64)
    for row in rows.groupBy("kind", "at").agg(F.sum("n").alias("n")).collect():
        out[row["kind"], row["at"]] = row["n"]
    return out


def _unpack_totals(rows: pa.Table, order: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of runs: training counts, whether the block owns the key, whether other texts hold it."""
    out: dict[int, list] = {longer: [] for longer in range(order)}
    for s, totals, flags in sorted(zip(rows["slice"].to_pylist(), rows["keys"].to_pylist(), rows["extra"].to_pylist())):
        n = pk.unpack_numbers(totals, np.uint64).astype(np.int64)
        flags = np.unpackbits(np.frombuffer(flags, dtype=np.uint8), count=2 * len(n)).astype(bool)
        out[s // _LENGTH].append((n, flags[: len(n)], flags[len(n) :]))
    return {kind: tuple(np.concatenate(c) for c in zip(*parts)) for kind, parts in out.items()}


def _weigh(rows: pa.Table) -> pa.Table:
    """Backoff weights of a slice of contexts, summed up for every document that asks for them."""
    if rows["slice"][0].as_py() < 0:
        return rows
    keys, lost, seen, asked = [], [], [], []
    for block, packed, extra in zip(rows["block"].to_pylist(), rows["keys"].to_pylist(), rows["extra"].to_pylist()):
        found, table = pk.unpack_keys(packed), pk.from_payload(extra)
        if "seen" in table.column_names:
            keys.append(found)
            lost.append(table["kept"].to_numpy())
            seen.append(table["seen"].to_numpy())
        else:
            asked.append((block, np.repeat(found, table["n"][0].as_py()), table["doc"][0].as_py()))
    contexts, at = np.unique(np.concatenate([*keys, np.zeros(0, dtype=np.uint64)]), return_inverse=True)
    weight = np.ones(len(contexts) + 1)
    if keys:
        kept, seen = (np.bincount(at, weights=np.concatenate(c)) for c in (lost, seen))
        weight[:-1] = np.maximum(1 - kept, 1e-300) / np.maximum(1 - seen, 1e-300)
    out = []
    for block, context, doc in asked:
        place = np.searchsorted(contexts, context)
        known = place < len(contexts)
        known[known] = contexts[place[known]] == context[known]
        docs, of = np.unique(np.asarray(doc, dtype=np.uint64), return_inverse=True)
        sums = np.bincount(of, weights=np.log10(weight[np.where(known, place, len(contexts))]))
        out.append((rows["slice"][0].as_py(), block, pk.pack_keys(docs), sums.tobytes()))
    return pk.packets(out)


def _finish(rows: pa.Table) -> pa.Table:
    docs, backoff = None, []
    for s, keys, extra in zip(rows["slice"].to_pylist(), rows["keys"].to_pylist(), rows["extra"].to_pylist()):
        if s < 0:
            docs = pk.from_payload(extra)
        else:
            backoff.append((pk.unpack_keys(keys).astype(np.int64), np.frombuffer(extra)))
    score = docs["score"].to_numpy().copy()
    for at, sums in backoff:
        score[at] += sums
    return docs.set_column(docs.column_names.index("score"), "score", pa.array(score))


def score_with_katz(docs: DataFrame, train: Column, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``train`` holds and score every row of ``docs``.

    A word is judged by up to ``order - 1`` words before it.

    Returns ``id, train, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words, with A-Z as a-z, and one end.  ``base_score`` is the
    log10 probability under add-one unigrams, ``score`` that under the model.
    A null or empty text is an end alone.  Ids may be null or repeat.  Without
    training rows every word is unknown and has probability one.  An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    blocks = save(pk.pack_blocks(rows), "blocks").select("block", "n_bytes", "payload")
    bits, _ = pk.slice_bits(blocks)
    totals, done = None, 0
    # Words and pairs are few beside longer runs; each longer length is counted by itself, so that less is shuffled at once.
    for upto in range(min(2, order), order + 1):
        counted = blocks.select("block", "payload").mapInArrow(partial(_count, bits=bits, order=upto, skip=done), pk.PACKET)
        part = save(counted.groupBy("slice").applyInArrow(_total, pk.PACKET), "counts")
        totals, done = part if totals is None else totals.unionByName(part), upto
    by_counts = _statistics(totals, order)
    by_count = by_counts[0]
    tokens, vocabulary = int(by_count[-1]), int(by_count[1:-1].sum())
    all_kept = [discounts(n[:-1]) for n in by_counts]
    kept = all_kept[0]
    sizes = np.arange(SMALL_COUNTS + 1)
    lost = (by_count[: SMALL_COUNTS + 1] * sizes * (1 - kept[:-1])).sum() + by_count[SMALL_COUNTS + 1 : -1].sum() * kept[-1]
    unknown = lost / tokens if tokens else 1.0

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        found, number = _Tokens(block["payload"][0].as_py(), order), block["block"][0].as_py()
        learnt, rows = _unpack_totals(answers, order), []
        (words, _, word_at), n_word = found.runs[0], learnt[0][0]
        of_token = n_word[word_at]
        texts = n_word[np.searchsorted(words, _END)]
        chance = np.where(n_word > 0, _discounted(n_word, kept) / max(tokens, 1), unknown)[word_at]
        shorter = of_token
        for longer in range(1, order):
            (_, start, at), (n, owned, _), context = found.runs[longer], learnt[longer], found.contexts[longer - 1]
            before = found.before(shorter, texts)
            share = _discounted(n, all_kept[longer]) / np.maximum(before[start], 1)
            # Only texts outside of the training ask for weights, so other contexts need none.
            asked = found.before(learnt[longer - 1][2][found.runs[longer - 1][2]], np.True_)
            mine = np.flatnonzero(owned & (n > 0) & asked[start])
            contexts, of = np.unique(context[start[mine]], return_inverse=True)
            sums = {"kept": np.bincount(of, weights=share[mine]), "seen": np.bincount(of, weights=chance[start[mine]])}
            for s, a, b in pk.slices_of(contexts, bits):
                rows.append((longer * _LENGTH + s, number, pk.pack_keys(contexts[a:b]), pk.to_payload(pa.table({k: v[a:b] for k, v in sums.items()}))))
            shorter = n[at]
            unseen = np.flatnonzero((shorter == 0) & (before > 0))
            unseen = unseen[np.argsort(context[unseen], kind="stable")]
            contexts, first = np.unique(context[unseen], return_index=True)
            first = np.append(first, len(unseen))
            for s, a, b in pk.slices_of(contexts, bits):
                asked = {"n": [np.diff(first[a : b + 1])], "doc": [found.of[unseen[first[a] : first[b]]].astype(np.int32)]}
                rows.append((longer * _LENGTH + s, number, pk.pack_keys(contexts[a:b]), pk.to_payload(pa.table(asked))))
            chance = np.where(shorter > 0, share[at], chance)
        base = np.log10((of_token + 1) / (tokens + vocabulary + 1))
        per_doc = lambda values: np.bincount(found.of, weights=values, minlength=len(found.docs))
        docs = pa.table(
            {
                "id": found.docs["id"],
                "train": found.docs["train"],
                "n_tokens": np.diff(found.first),
                "n_known": per_doc(of_token > 0).astype(np.int64),
                "train_tokens": np.full(len(found.docs), tokens),
                "base_score": per_doc(base),
                "score": per_doc(np.log10(chance)),
            }
        )
        rows.append((-2 - number, number, b"", pk.to_payload(docs)))
        return pk.packets(rows)

    scored = blocks.select("block", "payload").groupBy("block").cogroup(totals.where("block >= 0").groupBy("block")).applyInArrow(score, pk.PACKET)
    id_type = docs.schema[id_col].dataType.simpleString()
    out = scored.groupBy("slice").applyInArrow(_weigh, pk.PACKET).groupBy("block").applyInArrow(
        _finish, f"id {id_type}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return out.withColumnRenamed("id", id_col)


def documents_by_likelihood(spark, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    out = score_with_katz(docs, ~held_out)
    return out.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
