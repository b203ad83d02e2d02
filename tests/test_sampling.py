import random

import brute
import numpy as np
import pytest

from tabledeps.functions.encode import encode
from tabledeps.operators.sampling import agreeing_neighbours, largest_masks, sample_masks
from tabledeps.operators.search import search


@pytest.mark.parametrize("seed", range(20))
def test_neighbours_agree_on_masks_of_row_pairs(seed):
    pick = random.Random(seed)
    n = pick.randint(2, 6)
    rows = [tuple(pick.randrange(pick.choice([2, 4])) for _ in range(n)) for _ in range(pick.randint(1, 25))]
    masks = agreeing_neighbours([[np.array(c)] for c in zip(*rows)])
    every = brute.agree_sets(rows, n) | {0}
    assert set(masks.tolist()) <= every
    kept = largest_masks(masks, n).tolist()
    for a in range(n):
        outside = [m for m in masks.tolist() if not m >> a & 1]
        assert all(any(m & ~k == 0 for k in kept if not k >> a & 1) for m in outside)


def test_a_sample_saves_checks_and_changes_no_answer(spark):
    pick = random.Random(4)
    rows = [(i, pick.randrange(30), pick.randrange(4), pick.randrange(4), pick.randrange(9), i % 7) for i in range(600)]
    df = spark.createDataFrame([(*r, r[1] * 2) for r in rows], "a int, b int, c int, d int, e int, f int, g int")
    enc = encode(df)
    try:
        plain, seeded = search(enc, sample_rows=0), search(enc, sample_rows=200)
        assert sample_masks(enc, 200)
    finally:
        enc.release()
    assert seeded.fds() == plain.fds()
    assert seeded.n_checked < plain.n_checked
