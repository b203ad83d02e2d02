"""Discovery against the definition, on seeded random tables with tiny domains."""

import random

import pytest
from pyspark.sql import functions as F

import brute
from helpers import fd_set
from tabledeps.functions import encode as encoding
from tabledeps.operators.discover import (
    candidate_keys,
    fd_all,
    fd_determinants,
    fd_discover,
    fd_refuted,
    maximal_non_fds,
)
from tabledeps.operators import search as search_module
from tabledeps.operators.lattice import agree_sets, approx_fd_discover, g3_lattice


def random_table(seed):
    rng = random.Random(seed)
    n = rng.randint(2, 6)
    domains = [rng.randint(1, 4) for _ in range(n)]
    rows = []
    for _ in range(rng.randint(1, 25)):
        row = []
        for d in domains:
            v = rng.randint(0, d)
            row.append(None if v == d else v)
        rows.append(tuple(row))
    cols = [f"c{i}" for i in range(n)]
    return rows, cols


def frame(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"{c} int" for c in cols))


@pytest.mark.parametrize("seed", range(12))
def test_minimal_valid_refuted_match_brute_force(spark, seed):
    rows, cols = random_table(seed)
    n = len(cols)
    df = frame(spark, rows, cols)
    assert fd_set(fd_discover(df), cols) == brute.minimal_fds(rows, n)
    valid = brute.valid_fds(rows, n)
    assert fd_set(fd_all(df), cols) == valid
    refuted = fd_set(fd_refuted(df), cols)
    assert not refuted & valid
    assert len(refuted) + len(valid) == n * ((1 << (n - 1)) - 1)


@pytest.mark.parametrize("seed", range(12, 18))
def test_keys_border_agree_sets_match_brute_force(spark, seed):
    rows, cols = random_table(seed)
    n = len(cols)
    df = frame(spark, rows, cols)
    assert {sum(1 << cols.index(c) for c in r["attrs"]) for r in candidate_keys(df).collect()} == brute.candidate_keys(rows, n)
    assert {sum(1 << cols.index(c) for c in r["attrs"]) for r in agree_sets(df, cols).collect()} == brute.agree_sets(rows, n)
    agree = brute.agree_sets(rows, n)
    border = set()
    for a in range(n):
        fails = [x for x in range(1, 1 << n) if not x >> a & 1 and not brute.holds(agree, x, a)]
        border |= {(x, a) for x in fails if not any(y != x and x & y == x for y in fails)}
    assert fd_set(maximal_non_fds(df), cols) == border


@pytest.mark.parametrize("seed", range(18, 22))
def test_small_lhs_and_determinants_are_slices_of_the_full_answer(spark, seed):
    rows, cols = random_table(seed)
    df = frame(spark, rows, cols)
    full = brute.minimal_fds(rows, len(cols))
    assert fd_set(fd_discover(df, max_lhs=1), cols) == {(x, a) for x, a in full if bin(x).count("1") <= 1}
    target = cols[-1]
    assert fd_set(fd_determinants(df, target), cols) == {(x, a) for x, a in full if a == len(cols) - 1}


def test_row_order_duplicates_and_partitions_change_nothing(spark):
    rows, cols = random_table(99)
    base = fd_set(fd_discover(frame(spark, rows, cols)), cols)
    shuffled = rows[::-1] + rows[:3]
    df = frame(spark, shuffled, cols).repartition(7)
    assert fd_set(fd_discover(df), cols) == base


def test_exact_when_every_code_collides(spark, monkeypatch):
    # Force every non-NULL value onto one code: the collision count must
    # detect it and the rank fields must keep the answer exact.
    monkeypatch.setattr(encoding, "value_code", lambda c: F.when(c.isNull(), F.lit(encoding.NULL_CODE)).otherwise(F.lit(7)))
    rows, cols = random_table(5)
    df = frame(spark, rows, cols)
    enc = encoding.encode(df)
    try:
        assert any(len(f) == 2 for f in enc.fields)
    finally:
        enc.release()
    assert fd_set(fd_discover(df), cols) == brute.minimal_fds(rows, len(cols))


@pytest.mark.parametrize("seed", range(26, 30))
def test_approximate_fds_match_brute_force(spark, seed):
    rng = random.Random(seed)
    cols = ["a", "b", "c"]
    rows = [tuple(rng.randint(0, 3) for _ in cols) for _ in range(60)]
    df = frame(spark, rows, cols)
    limit = 0.1
    got = {(tuple(r["lhs"]), r["rhs"]): r["g3"] for r in approx_fd_discover(df, cols, limit).collect()}
    ok = {}
    for a in range(3):
        for x in range(1, 8):
            if x >> a & 1:
                continue
            removed, total = brute.g3(rows, [i for i in range(3) if x >> i & 1], a)
            if removed <= limit * total:
                ok[(x, a)] = removed / total
    minimal = {(x, a): v for (x, a), v in ok.items() if not any((y, a) in ok for y in range(1, x) if y & x == y)}
    expected = {(tuple(c for i, c in enumerate(cols) if x >> i & 1), cols[a]): v for (x, a), v in minimal.items()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


@pytest.mark.parametrize("seed", [3, 4])
def test_pair_stripped_copies_keep_the_answer_exact(spark, seed, monkeypatch):
    # Two mid-cardinality columns whose pairs are mostly unique, so left
    # sides holding both are checked on the pair-stripped copy; one pending
    # left side is enough to build it here.
    monkeypatch.setattr(search_module, "PAIR_MIN_SETS", 1)
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        a, b = rng.randint(0, 24), rng.randint(0, 24)
        rows.append((a, b, a % 3, (a + b) % 4 if rng.random() < 0.97 else None, rng.randint(0, 1)))
    rows += rows[:5]
    cols = ["a", "b", "c", "d", "e"]
    df = frame(spark, rows, cols)
    enc = encoding.encode(df)
    try:
        res = search_module.search(enc, sample_rows=0)
        assert enc.pair_rows, "no pair-stripped copy was built"
        got = set(res.fds())
    finally:
        enc.release()
    assert got == brute.minimal_fds(rows, len(cols))
    assert fd_set(fd_discover(df), cols) == got


@pytest.mark.parametrize("seed", [7, 8])
def test_g3_with_near_unique_column_matches_brute_force(spark, seed):
    # Column "u" is unique on most rows (with a few repeats and NULLs), so
    # pairs whose left side holds it are counted on its repeated rows only.
    rng = random.Random(seed)
    rows = []
    for k in range(120):
        u = None if k % 40 == 0 else (k if rng.random() < 0.8 else rng.randint(0, 5))
        rows.append((u, rng.randint(0, 2), rng.randint(0, 3), rng.choice([None, 1, 2])))
    cols = ["u", "b", "c", "d"]
    df = frame(spark, rows, cols)
    g3, total = g3_lattice(df, cols)
    got = {(r["lhs_mask"], r["a"]): r["n_removed"] for r in g3.collect()}
    assert total == len(rows)
    expected = {}
    for a in range(4):
        for x in range(1, 16):
            if not x >> a & 1:
                expected[(x, a)] = brute.g3(rows, [i for i in range(4) if x >> i & 1], a)[0]
    assert got == expected
