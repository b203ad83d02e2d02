"""Left sides are decided where the rows lie, however the rows are dealt."""

import random

import pytest

import brute
from helpers import fd_set
from tabledeps.operators import passes, search
from tabledeps.operators.discover import candidate_keys, fd_discover


@pytest.mark.parametrize("seed, combined", [(1, 0.0), (2, 0.3), (3, 1.0), (4, 0.0)])
def test_rows_are_dealt_by_column_and_not_once_per_left_side(spark, monkeypatch, seed, combined):
    def per_left_side(*args):
        raise AssertionError("rows were aggregated for each left side")

    monkeypatch.setattr(search, "validate_sets", per_left_side)
    monkeypatch.setattr(passes, "SAMPLE_ROWS", 0)
    monkeypatch.setattr(passes, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(passes, "COMBINED_SHARE", combined)
    pick = random.Random(seed)
    rows = [(pick.randrange(90), pick.randrange(12), pick.choice([None, 0, 1]), pick.randrange(25)) for _ in range(300)]
    rows = [(*r, r[1] % 5, (r[0] + r[3]) % 7) for r in rows] + [(*rows[0], rows[0][1] % 5, (rows[0][0] + rows[0][3]) % 7)]
    names = list("abcdef")
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in names))
    assert fd_set(fd_discover(df), names) == brute.minimal_fds(rows, len(names))
    keys = {sum(1 << names.index(c) for c in r["attrs"]) for r in candidate_keys(df).collect()}
    assert keys == brute.candidate_keys(rows, len(names))
