"""What follows from discovered dependencies, against plain Python on the same small tables."""

import itertools
import random

import pytest

import brute
from tabledeps.operators import lattice, profile
from tabledeps.operators.search import run_search

NAMES = list("abcde")
FULL = 31


@pytest.fixture(scope="module", params=range(3))
def searched(spark, request):
    pick = random.Random(request.param)
    rows = [(a := pick.randint(0, 4), a % 2, pick.randint(0, 1), pick.choice([None, 1, 2]), pick.randint(0, 5)) for _ in range(11)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in NAMES))
    return df, rows, run_search(df, NAMES)


def closure(valid, x):
    return x | sum(1 << a for a in range(5) if (x, a) in valid)


def follows(fds, x):
    """All columns that ``x`` determines by the dependencies in ``fds`` alone."""
    while True:
        more = x | sum({1 << a for y, a in fds if y & x == y and not x >> a & 1})
        if more == x:
            return x
        x = more


def test_agree_sets_in_batches(searched, monkeypatch):
    df, rows, _ = searched
    monkeypatch.setattr(lattice, "_SETS_PER_JOB", 7)
    got = {sum(1 << NAMES.index(c) for c in r["attrs"]) for r in lattice.agree_sets(df, NAMES).collect()}
    assert got == brute.agree_sets(rows, 5)


def test_estimated_cardinalities_are_close(spark):
    df = spark.range(20_000).selectExpr("id as a", "id % 300 as b", "if(id % 2 = 0, null, id % 10) as c")
    exact = {tuple(r["attrs"]): r["n_classes"] for r in profile.subset_cardinalities(df, ["a", "b", "c"]).collect()}
    close = profile.approx_subset_cardinalities(df, ["a", "b", "c"]).collect()
    assert {tuple(r["attrs"]) for r in close} == set(exact)
    assert all(abs(r[1] - exact[tuple(r["attrs"])]) <= 0.06 * exact[tuple(r["attrs"])] for r in close)
    for name, n in profile.approx_column_cardinality(df).select("column_name", "est_distinct").collect():
        assert abs(n - {"a": 20_000, "b": 300, "c": 5}[name]) <= 0.06 * n + 1
