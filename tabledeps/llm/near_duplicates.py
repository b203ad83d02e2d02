"""Near-duplicate documents by the word shingles they share, with exact links.

A document's signature holds the smallest hash of its shingles under several
hash functions.  Documents are posted under each coordinate and value of their
signatures.  Two similar documents agree on many coordinates, so each is posted
under its rarest values only, and still they meet in a list.

Documents that meet and look alike gather in clusters around the smallest id.
Within a cluster, similarities are exact and computed in blocks that return a
tree of links, never all pairs.  Lists are then merged for pairs from different
clusters alone; the lists of large groups of copies are skipped that way.  A
list of many documents that differ is first split by further keys they share.
Pairs that agree on enough coordinates are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledeps.llm import packets as pk
from tabledeps.llm.components import connected_components
from tabledeps.llm.words import flat_ranges, in_chunks, mix, span_hashes, split_words
from tabledeps.llm.workspace import save

COORDINATES = 24
MATCHES = 9
PREFIX = COORDINATES - MATCHES + 1
DEPTH = 3
SKETCH_BITS = 128
ALIKE = 86
LIKELY = 95
GATHERINGS = 3
OUTSIDE = 64
PART_ROWS = 4096
BLOCK_ROWS = 512
_BUCKET_BITS = 18
_FILTER_BITS = 24
_SEEDS = mix(np.arange(1, 2 * SKETCH_BITS + 1, dtype=np.uint64)).astype(np.uint32)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``width`` words of each text, A-Z as a-z; shorter texts are one run."""
    words = split_words(texts, lower=True)
    count = np.diff(words.first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    start = flat_ranges(words.first[:-1], runs)
    hashes = span_hashes(words.hashes, start, start + np.repeat(np.minimum(count, width), runs))
    ends = np.cumsum(runs)
    return [np.unique(hashes[b - n : b]) for b, n in zip(ends, runs)]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest hash of every set under each hash function; sets must not be empty."""
    out = np.empty((len(sets), SKETCH_BITS), dtype=np.uint32)
    sizes = np.cumsum([len(s) for s in sets])
    cuts = np.unique(np.append(np.searchsorted(sizes, np.arange(0, sizes[-1], 1 << 17), side="right"), [0, len(sets)]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        x = (np.concatenate(sets[a:b]) >> np.uint64(32)).astype(np.uint32)
        first = np.concatenate([[0], sizes[a : b - 1] - (sizes[a - 1] if a else 0)])
        for j in range(SKETCH_BITS):
            out[a:b, j] = np.minimum.reduceat((x ^ _SEEDS[2 * j]) * (_SEEDS[2 * j + 1] | np.uint32(1)), first)
    return out


_SIGNATURE = "id long, n_shingles long, one long, two long, sketch_a long, sketch_b long, signature binary"


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches):
        sets = shingle_sets(batch.column("text"), width)
        full = np.array([i for i, s in enumerate(sets) if len(s)], dtype=np.int64)
        numbers, signature = np.zeros((4, len(sets)), dtype=np.int64), [None] * len(sets)
        if len(full):
            found = _signatures([sets[i] for i in full])
            for row, digest in enumerate((1, 2)):
                numbers[row, full] = [mix(sets[i] + np.uint64(digest)).sum(dtype=np.uint64).view(np.int64) for i in full]
            bits = np.packbits((found >> np.uint32(7)) & np.uint32(1), axis=1).view(np.int64)
            numbers[2:, full] = bits.T
            for i, values in zip(full, found[:, :COORDINATES]):
                signature[i] = values.tobytes()
        columns = [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(n) for n in numbers), pa.array(signature, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "one", "two", "sketch_a", "sketch_b", "signature"])


def _keys(signatures: pa.Array) -> np.ndarray:
    """A 64-bit key for each coordinate and value of the signatures."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint32).reshape(-1, COORDINATES)
    return mix(values.astype(np.uint64) + (np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32)))


def _posting_lists(unique: DataFrame) -> DataFrame:
    """``id, n_shingles, sketch_a, sketch_b, signature, keys``: the rarest keys of each document first, by bucketed counts.

    Two documents that agree on ``MATCHES`` coordinates share one of the first ``PREFIX`` keys.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            counts += np.bincount((_keys(batch.column(0)) >> np.uint64(64 - _BUCKET_BITS)).ravel().astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    total = unique.select("signature").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _BUCKET_BITS, dtype=np.int64)
    counts[total["bucket"].to_numpy()] = total["n"].to_numpy()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch.column("signature"))
            order = np.lexsort((keys, counts[keys >> np.uint64(64 - _BUCKET_BITS)]), axis=1)[:, : PREFIX + DEPTH - 1]
            chosen = np.take_along_axis(keys, order, axis=1).view(np.int64)
            offsets = pa.array(np.arange(len(chosen) + 1) * chosen.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(chosen.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])

    columns = ["id", "n_shingles", "sketch_a", "sketch_b", "signature"]
    return unique.select(*columns).mapInArrow(choose, "id long, n_shingles long, sketch_a long, sketch_b long, signature binary, keys array<long>")


def _agreement(left: str, right: str) -> Column:
    """Equal bits of two sketches; half of them and half the similarity on average."""
    differ = [F.bit_count(F.col(f"{left}.sketch_{x}").bitwiseXOR(F.col(f"{right}.sketch_{x}"))) for x in "ab"]
    return SKETCH_BITS - differ[0] - differ[1]


def _clusters(lists: DataFrame) -> DataFrame:
    """``id, center``: documents that look alike, gathered around the smallest id.

    Each document looks at the smallest center of every list it is in and joins
    the smallest one that it resembles.  Later rounds bring in the documents that
    share no list with the center itself, only with others around it.
    """
    posts = lists.select("id", F.explode(F.slice("keys", 1, PREFIX)).alias("key"))
    sketch = lists.select("id", "sketch_a", "sketch_b")
    centers = lists.select("id", F.col("id").alias("center"))
    for _ in range(GATHERINGS):
        held = posts.join(centers, "id")
        heads = held.groupBy("key").agg(F.min("center").alias("head"), F.max("center").alias("high")).where("head < high")
        met = held.join(heads, "key").where("center > head").select("id", "head").distinct()
        pairs = met.join(sketch.alias("m"), "id").join(sketch.withColumnRenamed("id", "head").alias("h"), "head")
        nearest = pairs.where(_agreement("m", "h") >= ALIKE).groupBy("id").agg(F.min("head").alias("nearest"))
        centers = save(centers.join(nearest, "id", "left").select("id", F.least("center", "nearest").alias("center")), "clusters")
    return centers


def _pairs_across(lists: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """``a, b``: documents of different clusters that agree on ``MATCHES`` coordinates and may be similar enough.

    In each list, the documents outside of its largest cluster meet the others.
    Where too many are outside, the list is split by the next key that its
    documents share: two documents that agree on ``MATCHES`` coordinates have
    their ``n`` rarest common keys among the first ``PREFIX + n - 1`` of each.
    A pair counts only in the list of its rarest common keys, so it is found once.
    """
    docs = lists.join(clusters, "id")
    facts = docs.select("id", "n_shingles", "sketch_a", "sketch_b", "keys")
    posts = docs.select("id", "center", F.posexplode(F.slice("keys", 1, PREFIX)).alias("at", "list"))
    near = (_agreement("a", "b") >= LIKELY) & (100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles"))
    found = None
    for depth in range(1, DEPTH + 1):
        held = posts.groupBy("list", "center").count()
        mixed = held.groupBy("list").agg(F.sum("count").alias("n"), F.max(F.struct("count", "center")).alias("top")).where("n > top.count")
        mixed = mixed.select("list", F.col("top.center").alias("main"), "n", (F.col("n") - F.col("top.count")).alias("outside"))
        posts = save(posts.join(mixed, "list"), "postings")
        short = posts if depth == DEPTH else posts.where(F.col("outside") <= OUTSIDE)
        parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
        ready = short.join(facts, "id").withColumn("before", F.slice("keys", 1, F.col("at"))).drop("keys")
        one = ready.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).alias("a")
        two = ready.where("center <> main").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("b")
        meet = (F.col("a.list") == F.col("b.list")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.center") != F.col("b.center"))
        first = F.size(F.array_intersect("a.before", "b.before")) == depth - 1
        pairs = one.join(two, meet & near & first).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        found = pairs if found is None else found.unionByName(pairs)
        if depth < DEPTH:
            long = posts.where(F.col("outside") > OUTSIDE).select("id", "center", "list", "at").join(lists.select("id", "keys"), "id")
            later = F.slice("keys", F.col("at") + 2, F.lit(PREFIX + depth - 1) - F.col("at"))
            posts = long.select("id", "center", "list", "at", F.posexplode(later).alias("next", "key"))
            posts = posts.select("id", "center", (F.col("at") + 1 + F.col("next")).alias("at"), F.xxhash64("list", "key").alias("list"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32).reshape(-1, COORDINATES) for c in ("one", "two"))
            yield batch.select(["a", "b"]).filter(pa.array((one == two).sum(1) >= MATCHES))

    one, two = (lists.select(F.col("id").alias(c), F.col("signature").alias(s)) for c, s in (("a", "one"), ("b", "two")))
    return save(found.distinct(), "met").join(one, "a").join(two, "b").mapInArrow(count, "a long, b long")


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` of the documents in ``ids``.  A bitmap of fixed size spares most other texts the shuffle."""
    place = F.pmod(F.xxhash64("id"), F.lit(1 << _FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {1 << _FILTER_BITS}) % 64 as int))")
    marked = ids.select(F.floor(place / 64).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros((1 << _FILTER_BITS) // 64, dtype=np.int64)
    bitmap[marked["word"].to_numpy()] = marked["bits"].to_numpy()

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            at = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((bitmap[at // 64] >> (at % 64)) & 1 == 1))
            sets = [pk.pack_keys(s) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    found = docs.where("id is not null").withColumn("place", place).mapInArrow(shingle, "id long, shingles binary")
    return save(found.join(ids, "id", "left_semi").dropDuplicates(["id"]), "shingles")


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are similar, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, wide = np.zeros((len(sets), len(sets))), max(256, (1 << 22) // len(sets))
    for low in range(0, int(column[-1]) + 1, wide):
        a, b = np.searchsorted(column, [low, low + wide])
        part = np.zeros((len(sets), min(wide, int(column[-1]) + 1 - low)), dtype=np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _tree(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For every id the smallest one that it reaches."""
    order = np.argsort(ids)
    linked, label = linked[np.ix_(order, order)], np.arange(len(ids))
    while True:
        new = np.where(linked, label, len(ids)).min(1, initial=len(ids))
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            break
        label = new
    out = np.empty_like(ids)
    out[order] = ids[order][label]
    return out


_LINK = "a long, b long, center long, blocks int"


def _block_pairs(tied: DataFrame) -> DataFrame:
    """``id, center, one, two``: blocks in which documents of a cluster meet all that they aren't tied to.

    ``tied`` has ``id, center, root``.  The largest group with one root needs no
    comparison within; every other document meets the whole cluster.
    """
    groups = tied.groupBy("center", "root").count()
    largest = groups.groupBy("center").agg(F.max(F.struct("count", "root")).alias("top"), F.sum("count").alias("n"))
    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    largest = largest.where("n > top.count").select(
        "center", F.col("top.root").alias("main"), blocks(F.col("n") - F.col("top.count")).alias("outer"), blocks(F.col("top.count")).alias("inner")
    )
    docs, outside = tied.join(largest, "center"), F.col("root") != F.col("main")
    place = F.when(outside, F.pmod(F.xxhash64("id"), "outer")).otherwise(F.col("outer") + F.pmod(F.xxhash64("id"), "inner"))
    others = F.sequence(F.lit(0), F.col("outer") - 1 + F.when(outside, F.col("inner")).otherwise(0))
    docs = docs.withColumn("block", place.cast("int")).withColumn("other", F.explode(others)).where("block <> other")
    return docs.select("id", "center", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))


def _link_within(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the similar documents of each cluster.

    A large cluster is cut into blocks, and each block ties its documents to
    roots.  The roots are compared in new blocks for as long as that halves
    them.  Documents still apart then meet the others in pairs of blocks, so
    no task gets more than two blocks, however large the cluster is.
    """

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        roots = _tree(ids, _similar([pk.unpack_keys(s) for s in rows["shingles"].to_pylist()], percent))
        return pa.table({"a": ids, "b": roots, "center": rows["center"], "blocks": rows["blocks"]})

    left, links, tied = clusters, None, None
    while True:
        sizes = left.groupBy("center").count().where("count > 1")
        blocks = sizes.select("center", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
        members = left.join(blocks, "center").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        found = save(members.join(sets, "id").groupBy("center", "block").applyInArrow(compare, _LINK), "within")
        links = found if links is None else links.unionByName(found)
        large = found.where("blocks > 1")
        if tied is None:
            tied = large.select(F.col("a").alias("id"), "center", F.col("b").alias("root"))
            if tied.isEmpty():
                return links.where("a <> b").select("a", "b")
        else:
            new = found.select(F.col("a").alias("root"), "center", F.col("b").alias("new"))
            tied = save(tied.join(new, ["root", "center"], "left").select("id", "center", F.coalesce("new", "root").alias("root")), "tied")
        fewer = large.groupBy("center").agg(F.count_distinct("b").alias("roots"), F.count(F.lit(1)).alias("n")).where("2 * roots <= n")
        left = save(large.join(fewer, "center", "left_semi").select(F.col("b").alias("id"), "center").distinct(), "roots")
        if left.isEmpty():
            break
    apart = _block_pairs(tied).withColumn("blocks", F.lit(2)).join(sets, "id")
    links = links.unionByName(apart.groupBy("center", "one", "two").applyInArrow(compare, _LINK))
    return links.where("a <> b").select("a", "b")


def _link_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("one").to_pylist(), batch.column("two").to_pylist()):
                a, b = pk.unpack_keys(a), pk.unpack_keys(b)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (sets.select(F.col("id").alias(c), F.col("shingles").alias(s)) for c, s in (("a", "one"), ("b", "two")))
    return pairs.join(one, "a").join(two, "b").mapInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if they share at least ``percent`` (80 or more) of
    all their distinct runs of ``width`` words.  ``component_id`` is the smallest
    id reachable over links; the row that has it is kept.  Null, empty and
    blank texts have no runs and link with nothing.  Rows with a null id are
    kept, unlinked.  Of rows that repeat an id with different texts, one is
    compared.  Other columns are ignored, an empty table gives no rows.

    A link at the threshold is missed with a chance below one in a million.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = save(texts.mapInArrow(lambda batches: _sign(batches, width), _SIGNATURE), "signatures")
    same = ["one", "two", "n_shingles"]
    first = signed.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first_id"))
    smallest = -(-percent // max(1, 100 - percent))
    unique = signed.where(F.col("n_shingles") >= smallest).join(first, same).where("id = first_id").dropDuplicates(["id"])
    lists = save(_posting_lists(unique), "lists")
    clusters = _clusters(lists)
    pairs = save(_pairs_across(lists, clusters, percent), "pairs")
    large = clusters.groupBy("center").count().where("count > 1")
    needed = clusters.join(large, "center", "left_semi").select("id")
    needed = needed.unionByName(pairs.select(F.explode(F.array("a", "b")).alias("id"))).distinct()
    sets = _sets_of(texts, save(needed, "needed"), width)
    links = _link_within(clusters, sets, percent).unionByName(_link_pairs(pairs, sets, percent))
    reached = connected_components(links).select(F.col("node").alias("first_id"), "component")
    out = signed.select("id", *same).join(first, same, "left").join(reached, "first_id", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first_id", "id"))
    out = out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def documents_by_similarity(spark, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
