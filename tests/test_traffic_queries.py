"""Standard profiling runs over the traffic tables, against plain Python on the same rows."""

import collections
import itertools
import unicodedata

import pytest

import brute
from helpers import fd_set
from tabledeps.operators import discover, lattice, profile
from tabledeps.plans import claims, edge


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def hits(spark, tables):
    return [r.asDict() for r in edge.hits(spark, tables).collect()]


@pytest.fixture(scope="module")
def stated(spark, tables, hits):
    """Claims on bot_hits with known columns on both sides: id, left side, right side."""
    names, out = list(hits[0]), []
    for r in edge.table(spark, tables, "dep_claims").where("target = 'bot_hits'").collect():
        lhs, rhs = ([c.strip().lower() for c in side] for side in (r["lhs"], r["rhs"]))
        lhs = list(dict.fromkeys(lhs))
        right = [c for c in dict.fromkeys(rhs) if c not in lhs]
        if lhs and rhs and right and all(c in names for c in lhs + right):
            out.append((r["claim_id"], lhs, right))
    return out


def classes(rows, cols):
    return len({tuple(brute.norm(r[c]) for c in cols) for r in rows})


def holds(rows, lhs, rhs):
    return classes(rows, lhs) == classes(rows, lhs + rhs)


def test_claims_get_their_counts_and_status(spark, tables, hits, stated):
    got = {r["claim_id"]: r for r in edge.claims_verdicts(spark, tables).collect()}
    assert stated
    for cid, lhs, rhs in stated:
        a, b = classes(hits, lhs), classes(hits, lhs + rhs)
        assert (got[cid]["status"], got[cid]["n_lhs_classes"], got[cid]["n_joint_classes"]) == ("holds" if a == b else "fails", a, b)


def test_claims_are_graded_by_right_side(spark, tables, hits, stated):
    want = set()
    for cid, lhs, rhs in stated:
        for a in rhs:
            smaller = (list(s) for s in itertools.combinations(lhs, len(lhs) - 1) if s)
            grade = "minimal" if not any(holds(hits, s, [a]) for s in smaller) else "non_minimal"
            want.add((cid, a, grade if holds(hits, lhs, [a]) else "false"))
    assert {tuple(r) for r in edge.claims_graded(spark, tables).select("claim_id", "rhs", "grade").collect()} == want


def test_claims_are_judged_day_by_day(spark, tables, hits, stated):
    days = collections.defaultdict(list)
    for r in hits:
        days[r["ts"].date()].append(r)
    want = {(cid, d, len(rows), holds(rows, lhs, rhs)) for d, rows in days.items() for cid, lhs, rhs in stated}
    assert {tuple(r) for r in edge.claims_daily(spark, tables).collect()} == want


def test_error_of_claims_counts_rows_to_delete(spark, tables, hits, stated):
    got = {r["claim_id"]: r["n_removed"] for r in edge.claims_error(spark, tables).collect()}
    for cid, lhs, rhs in stated:
        groups = collections.defaultdict(collections.Counter)
        for r in hits:
            groups[tuple(brute.norm(r[c]) for c in lhs)][tuple(brute.norm(r[c]) for c in rhs)] += 1
        assert got[cid] == sum(sum(g.values()) - max(g.values()) for g in groups.values())


def test_implied_claims_follow_from_the_others(spark, tables, stated):
    got = {r["claim_id"]: r["implied"] for r in edge.claims_implied(spark, tables).collect()}
    for cid, lhs, rhs in stated:
        known = set(lhs)
        for _ in stated:
            for other, left, right in stated:
                if other != cid and set(left) <= known:
                    known |= set(right)
        assert got[cid] == (set(rhs) <= known)


def test_replayed_hits_are_whole_rows(spark, tables, hits):
    counts = collections.Counter(tuple(brute.norm(v) for v in r.values()) for r in hits)
    want = sorted((row[0], n) for row, n in counts.items() if n > 1)
    assert sorted(tuple(r) for r in edge.replayed_hits(spark, tables).collect()) == want


def test_halves_are_compared_and_their_refutations_united(spark, tables, hits):
    n, found, refuted = len(edge.IDENTITY), [], set()
    for first in (True, False):
        rows = [[r[c] for c in edge.IDENTITY] for r in hits if (str(r["ts"]) < edge.MIDPOINT) == first]
        found.append(brute.minimal_fds(rows, n))
        every = {(x, a) for a in range(n) for x in range(1, 1 << n) if not x >> a & 1}
        refuted |= every - brute.valid_fds(rows, n)
    got = edge.identity_fds_by_half(spark, tables)
    assert fd_set(got.where("only_in = 'first'"), edge.IDENTITY) == found[0] - found[1]
    assert fd_set(got.where("only_in = 'second'"), edge.IDENTITY) == found[1] - found[0]
    assert fd_set(edge.identity_refuted_by_half(spark, tables), edge.IDENTITY) == refuted


def test_typed_log_writes_kept_and_rejected_lines(spark, tables, scratch):
    kept = edge.log_typed(spark, tables, f"{scratch}/typed")
    rejected = spark.read.parquet(f"{scratch}/typed/rejected")
    assert {"line_id", "src_file", "line_no", "field"} <= set(rejected.columns)
    assert kept.count() == spark.read.parquet(f"{scratch}/typed/kept").count()
    assert kept.count() + rejected.count() == edge.log_lines(spark, tables).count()


def test_streamed_claims_are_judged_by_the_hour(spark, tables, hits, stated, scratch):
    hours = collections.defaultdict(list)
    for r in hits:
        hours[r["ts"].replace(minute=0, second=0, microsecond=0)].append(r)
    want = {(cid, h, len(rows), holds(rows, lhs, rhs)) for h, rows in hours.items() for cid, lhs, rhs in stated}
    for _ in range(2):
        got = edge.streamed_claim_windows(spark, tables, f"{scratch}/windows").select("claim_id", "window_start", "n_rows", "holds")
        assert {tuple(r) for r in got.collect()} == want


def test_streamed_log_lines_are_set_aside_once(spark, tables, scratch):
    header = ",".join(r["name"] for r in edge.table(spark, tables, "feed_columns").where("feed = 'botlog_v2'").orderBy("col_pos").collect())
    want, lines = set(), edge.log_lines(spark, tables).collect()
    for r in lines:
        line = r["line"].removesuffix("\r")
        n = line.count(",") + 1
        if line == header or n != 15:
            want.add((r["line_id"], r["src_file"], r["line_no"], n, "header" if line == header else "short" if n < 15 else "long"))
    for _ in range(2):
        got = edge.streamed_quarantine(spark, tables, scratch).select("line_id", "src_file", "line_no", "n_fields", "reason")
        assert sorted(map(tuple, got.collect())) == sorted(want)
        assert spark.read.parquet(f"{scratch}/out/kept").count() == len(lines) - len(want)


def test_name_conflicts_that_remain_after_normalising(spark, tables, hits):
    names, rows = collections.defaultdict(set), collections.Counter()
    for r in hits:
        if r["bot_id"] is not None:
            names[r["bot_id"]].add(r["bot_name"])
            rows[r["bot_id"]] += 1
    normal = lambda s: s and unicodedata.normalize("NFC", s).strip().casefold()
    want = {(b, len({normal(s) for s in n}), len(n), rows[b]) for b, n in names.items() if len({normal(s) for s in n}) > 1}
    got = edge.bot_name_violations_normalized(spark, tables).select("bot_id", "n_normal_values", "n_raw_values", "n_rows")
    assert {tuple(r) for r in got.collect()} == want


def test_repeated_column_sets_count_once(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "a int, b int")
    got = profile.subset_cardinalities(df, ["a", "b"], sets=[["a", "b"], ["b", "a"], ["a"], ["a"]])
    assert sorted((r["attrs"], r["n_classes"]) for r in got.collect()) == [(["a"], 2), (["a", "b"], 3)]


def test_approximate_dependencies_of_many_rows(spark):
    df = spark.range(300_000).selectExpr("id % 1000 as a", "if(id < 100, -1, id % 10) as b")
    got = {(tuple(r["lhs"]), r["rhs"]) for r in lattice.approx_fd_discover(df, ["a", "b"], 0.01).collect()}
    assert got == {(("a",), "b")}


def test_small_left_sides_of_a_wide_table(spark):
    wide = spark.createDataFrame([tuple(range(30)), tuple(i % 2 * 50 + i for i in range(30))], ", ".join(f"c{i} int" for i in range(30)))
    got = {(tuple(r["lhs"]), r["rhs"]) for r in discover.fd_all(wide, max_lhs=2).collect()}
    odd = lambda c: int(c[1:]) % 2 == 1
    names = wide.columns
    want = {(x, a) for k in (1, 2) for x in itertools.combinations(names, k) for a in names if a not in x and (not odd(a) or any(map(odd, x)))}
    assert got == want


def small_table(spark, seed, cols="abcd"):
    import random

    pick = random.Random(seed)
    rows = [tuple(pick.choice([None, 0.0, -0.0, float("nan"), 1.0]) for _ in cols) for _ in range(9)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)), rows


@pytest.mark.parametrize("seed", range(4))
def test_dependencies_across_tables_and_within_groups(spark, seed):
    (one, rows), (other, more) = small_table(spark, seed), small_table(spark, seed + 50)
    names = list("abcd")
    want = brute.minimal_fds(rows, 4) - brute.valid_fds(more, 4)
    assert fd_set(discover.fds_broken_in(one, other), names) == want
    valid = brute.valid_fds(rows, 4)
    within = {(x & ~8, a) for x, a in valid if x & 8 and x != 8}
    minimal = {(x, a) for x, a in within if not any((y, a) in within for y in range(1, x) if y & x == y)}
    assert fd_set(discover.conditional_fds(one, "d"), names) == {p for p in minimal if p not in valid}


def test_verdict_table_survives_a_stop_before_the_commit(spark, scratch):
    verdicts = spark.createDataFrame([(1, "holds", 2, 2)], claims.VERDICT_SCHEMA)
    claims.upsert_verdicts(spark, verdicts, f"{scratch}/t")
    verdicts.write.parquet(f"{scratch}/t/v00000002")
    assert claims.upsert_verdicts(spark, verdicts, f"{scratch}/t").count() == 1
