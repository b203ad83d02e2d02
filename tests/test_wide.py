import random

import pytest

from tabledeps.operators import profile
from tabledeps.operators.validate import fd_check_batch


def determines(rows, x, a):
    return len({r[x] for r in rows}) == len({(r[x], r[a]) for r in rows})


def test_tables_wider_than_one_mask_are_checked(spark):
    pick = random.Random(2)
    base = [[pick.randrange(6) for _ in range(60)] for _ in range(20)]
    columns = [base[i % 20] if i % 3 else [v // (1 + i % 4) for v in base[i % 20]] for i in range(70)]
    rows = list(zip(*columns))
    names = [f"c{i}" for i in range(70)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in names))
    got = {(r.lhs, r.rhs): r.holds for r in fd_check_batch(df).collect()}
    assert len(got) == 70 * 69
    wanted = {(x, a) for x in range(0, 70, 7) for a in range(70) if a != x}
    assert all(got[names[x], names[a]] == determines(rows, x, a) for x, a in wanted)
    profiled = {r.column_name: r.n_distinct for r in profile.column_profile(df).collect()}
    assert profiled == {c: len(set(v)) for c, v in zip(names, columns)}


@pytest.mark.parametrize("kept_rows", [0, 100_000])
def test_cardinalities_of_all_subsets(spark, monkeypatch, kept_rows):
    monkeypatch.setattr(profile, "ROLL_UP_ROWS", kept_rows)
    pick = random.Random(6)
    rows = [(i % 50, pick.choice([None, 1.5, float("nan")]), pick.randrange(9), pick.choice("ab"), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b double, c int, d string, e int")
    key = lambda r, s: tuple("nan" if r["abcde".index(c)] != r["abcde".index(c)] else r["abcde".index(c)] for c in s)
    for by in ([], ["e"]):
        cols = [c for c in "abcde" if c not in by]
        got = {(r["e"] if by else None, tuple(r.attrs)): r.n_classes for r in profile.subset_cardinalities(df, cols, by=by).collect()}
        want = {}
        for s in profile.subsets(cols):
            for part in [0, 1] if by else [None]:
                want[part, tuple(s)] = len({key(r, s) for r in rows if part is None or r[4] == part})
        assert got == want
