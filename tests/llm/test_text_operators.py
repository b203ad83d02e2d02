import collections
import math
import random
import zlib

import numpy as np
import plain
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabledeps.llm import (
    exact_duplicates,
    katz_model,
    near_duplicates,
    packets,
    quality_rules,
    repeated_passages,
    sequence_packing,
    source_mixture,
)
from tabledeps.llm.components import connected_components

# Names that the operators use themselves, as extra columns of the input.
SCHEMA = "doc_id long, text string, source string, id string, key int, row int, kept int, copy int, score int, block int"


def documents(spark, rows):
    """``(id, text)`` rows with extra columns."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 4 else None, "x", 1, 2, 3, 4, 5, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "straße", "Ab", "aB", " x"]
    sentence = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    base, shared = sentence(90), sentence(12)
    rows = [" ".join(sentence(pick.randint(1, 70))) for _ in range(25)]
    for _ in range(12):
        copy = list(base)
        for _ in range(pick.randint(1, 6)):
            copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
        rows.append("\t".join(copy))
    rows += [" ".join([*sentence(9), *shared, *sentence(5)]) for _ in range(4)]
    rows += [rows[3], rows[3], None, "", " \n\t", "one", "ONE", "same same " * 3000, "  wide", "a b", "A  B"]
    return list(enumerate(rows, start=1))


def test_repeated_passages_match_a_plain_count(spark, texts):
    got = repeated_passages.remove_repeated_passages(documents(spark, texts), window=6).collect()
    want = plain.without_repeats([t for _, t in texts], 6)
    assert {tuple(r) for r in got} == {(i, *w) for (i, _), w in zip(texts, want)}
    assert sum(w[1] for w in want) > 100


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, texts, width):
    got = near_duplicates.near_duplicates(documents(spark, texts), width=width).collect()
    want = plain.near_groups(texts, width)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got) and len(got) == len(texts)


def test_large_cluster_is_linked_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    got = near_duplicates.near_duplicates(documents(spark, texts), width=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain.near_groups(texts, 2)


@pytest.mark.parametrize("outside", [0, 3])
def test_links_between_clusters_survive_the_splitting_of_lists(spark, texts, monkeypatch, outside):
    monkeypatch.setattr(near_duplicates, "ALIKE", near_duplicates.SKETCH_BITS + 1)  # every document is a cluster of its own
    monkeypatch.setattr(near_duplicates, "OUTSIDE", outside)
    monkeypatch.setattr(near_duplicates, "PART_ROWS", 5)
    got = near_duplicates.near_duplicates(documents(spark, texts), width=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain.near_groups(texts, 2)


def test_no_task_compares_a_whole_cluster(spark, monkeypatch):
    # Made-up texts: near copies whose smallest look-alike is an older revision that shares half of their word pairs.
    pick = random.Random(3)
    base = [f"w{pick.randrange(5000)}" for _ in range(400)]
    rows = [(0, " ".join([*base[:270], *(f"old{i}" for i in range(130))]))]
    for i in range(1, 121):
        copy = list(base)
        for at in pick.sample(range(400), 3):
            copy[at] = f"new{i}"
        rows.append((i, " ".join(copy)))
    similar = near_duplicates._similar

    def bounded(sets, percent):
        assert len(sets) <= 60
        return similar(sets, percent)

    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 16)
    monkeypatch.setattr(near_duplicates, "_similar", bounded)
    got = near_duplicates.near_duplicates(documents(spark, rows), width=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: min(i, 1) for i, _ in rows}


@pytest.mark.parametrize("order", [2, 3, 4])
def test_katz_scores_match_plain_counts_and_sum_to_one(spark, texts, order):
    rows = [(i, t, i % 4 != 0) for i, t in texts]
    want, sums = plain.katz_scores(rows, katz_model.discounts, order)
    assert sums == pytest.approx([1] * len(sums))
    got = katz_model.score_with_katz(documents(spark, texts), F.col("doc_id") % 4 != 0, order).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_tokens"], r["n_known"], r["base_score"], r["score"]) == pytest.approx(want[r["doc_id"]])


def test_katz_tells_which_words_occur_outside_of_the_training():
    payload = packets.to_payload(pa.table({"text": ["a b", "b c"], "train": [True, False]}))
    batch = pa.RecordBatch.from_pydict({"block": [0], "payload": [payload]})
    counted = pa.Table.from_batches(katz_model._count([batch], bits=1, order=1, skip=0))
    slices = [counted.filter(pc.equal(counted["slice"], s)) for s in set(counted["slice"].to_pylist())]
    totals = pa.concat_tables([katz_model._total(rows) for rows in slices])
    trained, _, outside = katz_model._unpack_totals(totals.filter(pc.equal(totals["block"], 0)), order=1)[0]
    assert sorted(zip(trained.tolist(), outside.tolist())) == [(0, True), (1, False), (1, True), (1, True)]


def test_discounts_leave_something_at_every_count():
    for numbers in ([0] * 8, [0, 900, 300, 150, 90, 60, 43, 500], [0, 1, 0, 0, 5, 0, 0, 0]):
        kept = katz_model.discounts(np.array(numbers))
        assert (kept[1:-1] > 0).all() and (kept[1:-1] < 1).all() and 0 < kept[-1] < 1


def test_exact_duplicates_keep_the_largest_id(spark, texts):
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    out = exact_duplicates.exact_duplicates(documents(spark, texts)).collect()
    want = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), plain.digest(t)) for i, t in texts}
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in out} == want


def test_one_of_several_rows_with_the_same_id_and_text_stays(spark):
    rows = [(7, "a"), (7, "a"), (3, "a"), (None, "b"), (None, "b"), (None, "c"), (2, "c"), (7, "d")]
    left = exact_duplicates.drop_exact_duplicates(documents(spark, rows)).collect()
    assert sorted((r["text"], r["doc_id"]) for r in left) == [("a", 7), ("b", None), ("c", 2), ("d", 7)]


def test_equal_fingerprints_of_different_texts_do_no_harm(spark, texts, monkeypatch):
    monkeypatch.setattr(exact_duplicates.F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    left = exact_duplicates.drop_exact_duplicates(documents(spark, texts))
    assert left.count() == len({t or "" for _, t in texts}) and left.columns == documents(spark, texts).columns


def test_packing_places_every_token_once(spark, texts):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    # Made-up texts: the string of a special token, and white space too long for the split pattern.
    texts = [*texts, (9001, "a <|endoftext|> b"), (9002, "a" + " " * 1_100_000 + "b")]
    out = sequence_packing.pack_sequences(documents(spark, texts), capacity=64).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in out:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["piece"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            assert r["length"] == 64 or r["piece"] == 0
            at += r["length"]
        assert at == len(ids)
    for placed in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(placed))])
        assert [o for o, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 64


@pytest.mark.parametrize("seed", range(12))
def test_packing_plan_is_as_short_as_possible(seed):
    pick = random.Random(seed)
    lengths = sorted(pick.randint(1, 12) for _ in range(7))

    def fewest(left, bins):
        if not left:
            return len(bins)
        options = {b for b in bins if b >= left[-1]}
        tries = [fewest(left[:-1], sorted([*bins[: bins.index(b)], *bins[bins.index(b) + 1 :], b - left[-1]])) for b in options]
        return min([*tries, fewest(left[:-1], sorted([*bins, 12 - left[-1]]))])

    plan = sequence_packing.plan_sequences(collections.Counter(lengths), 12)
    placed = collections.Counter()
    for times, filling in plan:
        assert sum(n * k for n, k in filling.items()) <= 12
        placed.update({n: times * k for n, k in filling.items()})
    assert placed == collections.Counter(lengths) and sum(times for times, _ in plan) == fewest(lengths, [])


def test_fillings_start_with_the_least_waste():
    counts = np.zeros(1025, dtype=np.int64)
    counts[[200, *range(321, 362)]] = 9
    assert list(sequence_packing.fillings(counts, 400)) == [{200: 2}, {361: 1}]
    n = 410
    plan = sequence_packing.plan_sequences({624: n, 200: 2 * n, **{length: 3 * n // 41 for length in range(321, 362)}}, 1024)
    assert sum(times for times, _ in plan) <= 2.01 * n


def test_mixture_repeats_documents_at_the_rate_of_their_source(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "'t' as text", "if(id % 10 = 0, null, 'large') as source", "1 as copy")
    weights = spark.createDataFrame([(None, 3.0), ("large", 1.0), ("absent", 9.0)], "source string, weight double")
    out = source_mixture.mix_sources(docs, weights, size=20_000)
    times = {(r["source"], r["n"]): r["count"] for r in out.groupBy("source", "doc_id").agg(F.count("*").alias("n")).groupBy("source", "n").count().collect()}
    for source, n, mean in ((None, 3000, 5.0), ("large", 27_000, 5000 / 27_000)):
        for k in range(1, 9):
            expected = n * math.exp(-mean) * mean**k / math.factorial(k)
            assert abs(times.get((source, k), 0) - expected) < 5 * math.sqrt(expected) + 2
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, source_mixture.mix_sources(docs.repartition(3), weights, size=20_000).collect()), key=str)


def test_mixture_of_more_sources_than_are_broadcast(spark, monkeypatch):
    docs = spark.range(3_000).selectExpr("id as doc_id", "'t' as text", "if(id % 3 = 0, null, cast(id % 7 as string)) as source")
    want = sorted(map(tuple, source_mixture.mix_sources(docs, source_mixture.balanced_weights(docs)).collect()), key=str)
    monkeypatch.setattr(source_mixture, "BROADCAST_SOURCES", -1)
    assert sorted(map(tuple, source_mixture.mix_sources(docs, source_mixture.balanced_weights(docs)).collect()), key=str) == want


@pytest.mark.parametrize("mean", [0.01, 3.0, 900.0, 20_000.0])
def test_counts_invert_the_poisson_distribution(spark, mean):
    chances = [0.0, 0.1, 0.5, 0.9, 1 - 2.0**-53]
    rows = spark.createDataFrame([(mean, c) for c in chances], "mean double, chance double")
    got = {r["chance"]: r["n"] for r in rows.select("chance", source_mixture.poisson_count(F.col("mean"), F.col("chance")).alias("n")).collect()}
    logs = np.cumsum([-mean, *(math.log(mean / k) for k in range(1, int(2 * mean + 50)))])
    below = np.cumsum(np.exp(logs))
    for chance in chances[:-1]:
        assert abs(got[chance] - int((below <= chance).sum())) <= (chance > 0 and mean > 100)
    assert mean <= got[chances[-1]] <= mean + 12 * math.sqrt(mean) + 32


def test_quality_rules_hold_on_documents_not_learnt_from(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_rules.documents_by_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.9
    assert all(r["predicted"] for r in rows if r["quality"])


def test_quality_of_odd_texts_and_labels(spark, texts):
    docs = documents(spark, texts)
    for labels in ([], [(1, 1), (2, 1)], [(i, i % 2) for i, _ in texts] + [(None, 1), (2, None)]):
        model = quality_rules.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        out = quality_rules.score_quality(docs, model)
        assert out.columns == [*(c for c in docs.columns if c != "score"), "score", "predicted"]
        assert all(0 <= r["score"] <= 1 for r in out.collect()) and out.count() == len(texts)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 95: 90, 100: 90}


OPERATORS = {
    "passages": repeated_passages.remove_repeated_passages,
    "near": near_duplicates.near_duplicates,
    "exact": exact_duplicates.exact_duplicates,
    "packing": sequence_packing.pack_sequences,
    "katz": lambda docs: katz_model.score_with_katz(docs, F.lit(True)),
    "mixture": lambda docs: source_mixture.mix_sources(docs, source_mixture.balanced_weights(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_null_ids_and_repeated_rows(spark, name):
    assert OPERATORS[name](documents(spark, [])).count() == 0
    rows = [(None, "a b c"), (None, None), (3, "a b c"), (3, "a b c"), (5, None)]
    out = OPERATORS[name](documents(spark, rows)).collect()
    if name != "mixture":
        assert collections.Counter(r["doc_id"] for r in out) == {None: 2, 3: 2, 5: 1}
