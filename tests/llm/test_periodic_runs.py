import random
import re

import numpy as np
import pytest

from tabledeps.llm.periodic_runs import collapse_runs, find_runs
from tabledeps.llm.words import mix


def plain_runs(words, shortest=12):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(shortest, 2 * period):
                runs.setdefault((i, j + period), period)
            i = max(j, i) + 1
    return sorted(((a, b, p) for (a, b), p in runs.items()), key=lambda r: (r[0], r[2]))


def found_runs(words):
    return [tuple(map(int, r)) for r in find_runs(mix(np.array(words, dtype=np.uint64)))]


def nested(pick):
    """A random sequence of repeats within repeats."""
    words = [pick.randrange(pick.choice([2, 3, 50])) for _ in range(pick.randint(1, 6))]
    for _ in range(pick.randint(1, 4)):
        words = words * pick.randint(1, 7) + [pick.randrange(4) for _ in range(pick.randrange(4))]
        words = words[pick.randrange(3) :] + words[: pick.randrange(len(words))]
    return words[:600]


@pytest.mark.parametrize("seed", range(60))
def test_runs_match_a_comparison_at_every_distance(seed):
    words = nested(random.Random(seed))
    assert found_runs(words) == plain_runs(words)


def test_periodic_regions_that_meet_propose_long_periods():
    for unit in ([1, 2], [1, 2, 3], [1, 1, 2, 1]):
        for extra in range(1, len(unit)):
            words = unit * 60 + unit[:extra] + unit * 60
            assert found_runs(words) == plain_runs(words)


def test_sequences_without_squares_or_with_hash_symmetries():
    thue_morse = [i.bit_count() % 2 for i in range(4096)]
    assert found_runs(thue_morse) == plain_runs(thue_morse)
    assert found_runs(list(range(5000))) == []
    assert found_runs([7] * 300000) == [(0, 300000, 1)]


def test_texts_keep_one_period_of_each_run(spark):
    pick = random.Random(3)
    texts = [" ".join(f"w{w}" for w in nested(pick)) for _ in range(20)]
    texts += [None, "", " \n", "a", "Row\tof É\n" * 30, "x y " * 20000, "a b c", "a b c"]
    rows = [(i, t, 5, "z") for i, t in enumerate(texts)] + [(None, "la " * 12, 5, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(rows)
    assert got[None].collapsed_text == "la"
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 2)] if len(words) > 5000 else plain_runs(words)
        gone = {at for a, b, p in runs for at in range(a + p, b)}
        assert [(r.start, r.start + r.length, r.period) for r in got[i].runs] == runs
        assert got[i].collapsed_text == " ".join(w for at, w in enumerate(words) if at not in gone)
    assert collapse_runs(docs.limit(0)).count() == 0
