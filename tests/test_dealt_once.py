"""Work and state grow with the rows, not with the number of column sets."""

import datetime
import random

import pytest

import brute
from tabledeps.operators import discover, lattice, profile, validate
from tabledeps.plans import claims as claim_checks

NAMES = list("abcde")


@pytest.fixture
def rows():
    pick = random.Random(3)
    return [(pick.randrange(60), pick.randrange(9), pick.choice([None, 0, 1]), pick.randrange(4), k % 50) for k in range(150)]


@pytest.fixture
def few_copies(spark, monkeypatch):
    """Fails when the rows are copied for more column sets than there are columns."""
    frame = type(spark.range(0))
    grouped = frame.groupingSets

    def checked(self, sets, *columns):
        assert len(sets) <= len(NAMES), "rows were copied for every column set"
        return grouped(self, sets, *columns)

    monkeypatch.setattr(frame, "groupingSets", checked)


def test_approximate_fds_copy_no_rows_per_column_set(spark, rows, few_copies):
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in NAMES))
    got = {(sum(1 << NAMES.index(c) for c in r["lhs"]), NAMES.index(r["rhs"])) for r in lattice.approx_fd_discover(df, NAMES, 0.1).collect()}
    ok = set()
    for a in range(5):
        for x in range(1, 32):
            if not x >> a & 1 and brute.g3(rows, [i for i in range(5) if x >> i & 1], a)[0] <= 0.1 * len(rows):
                ok.add((x, a))
    assert got == {(x, a) for x, a in ok if not any((y, a) in ok for y in range(1, x) if y & x == y)}


def test_agree_sets_copy_no_rows_per_column_set(spark, rows, few_copies):
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in NAMES))
    assert {sum(1 << NAMES.index(c) for c in r["attrs"]) for r in lattice.agree_sets(df, NAMES).collect()} == brute.agree_sets(rows, 5)


def test_single_left_sides_aggregate_no_wide_rows(spark, rows, monkeypatch):
    def per_left_side(*args):
        raise AssertionError("rows were aggregated for each left side")

    monkeypatch.setattr(validate, "validate_sets", per_left_side, raising=False)
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in NAMES))
    agree = brute.agree_sets(rows, 5)
    sets = [["a"], ["e"], ["b", "e"], ["a", "b", "d"], []]
    got = validate.determined_by(df, sets)
    for s in sets:
        x = sum(1 << NAMES.index(c) for c in s)
        assert got[tuple(s)] == {c for a, c in enumerate(NAMES) if c in s or brute.holds(agree, x, a)}


def test_grades_count_no_tuples_per_left_side(spark, rows, monkeypatch):
    def per_left_side(*args):
        raise AssertionError("tuples were counted for each left side")

    monkeypatch.setattr(claim_checks, "set_cardinalities", per_left_side)
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in NAMES))
    claims = [(1, ["a", "e"], ["b", "c"]), (2, ["b"], ["d"]), (3, ["a", "b", "d"], ["c", "e"]), (4, ["a", "b", "d", "e"], ["c"])]
    resolved = spark.createDataFrame([(*c, None) for c in claims], "claim_id long, lhs array<string>, rhs array<string>, status string")
    valid, minimal, want = brute.valid_fds(rows, 5), brute.minimal_fds(rows, 5), set()
    for claim, lhs, rhs in claims:
        for c in rhs:
            fd = (sum(1 << NAMES.index(x) for x in lhs), NAMES.index(c))
            want.add((claim, c, "minimal" if fd in minimal else "non_minimal" if fd in valid else "false"))
    assert {tuple(r) for r in claim_checks.grade_claims(df, resolved).collect()} == want


@pytest.mark.parametrize("slice_rows", [40, 1000])
def test_slices_are_searched_apart(spark, rows, monkeypatch, few_copies, slice_rows):
    monkeypatch.setattr(discover, "SLICE_ROWS", slice_rows)
    of = [None if k < 30 else "one" if k == 30 else "p" if k % 3 else "q" for k in range(len(rows))]
    df = spark.createDataFrame([(s, *r) for s, r in zip(of, rows)], "part string, " + ", ".join(f"{c} int" for c in NAMES))
    got = {(r["part"], sum(1 << NAMES.index(c) for c in r["lhs"]), NAMES.index(a)) for r in discover.fd_discover_by_slice(df, NAMES, "part").collect() for a in r["rhs"]}
    assert got == {(s, x, a) for s in set(of) for x, a in brute.minimal_fds([r for t, r in zip(of, rows) if t == s], 5)}


def test_many_sets_are_counted_on_few_rows_at_a_time(spark, rows, monkeypatch):
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 40)
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in NAMES))
    counted = profile.subset_cardinalities(df, NAMES, sets=[["a", "b"], ["b", "c"], ["d"]])
    assert "RoundRobinPartitioning(4)" in counted._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r["attrs"]): r["n_classes"] for r in counted.collect()} == {
        s: len({tuple(r[NAMES.index(c)] for c in s) for r in rows}) for s in (("a", "b"), ("b", "c"), ("d",))
    }
