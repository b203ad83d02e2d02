import math
import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tabledeps.operators.asof import asof_join
from tabledeps.plans import edge
from tabledeps.plans.repair import repair_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_hits_get_the_owner_of_their_time(spark, tables):
    ranges = defaultdict(list)
    for r in edge.table(spark, tables, "asn_ranges").collect():
        ranges[r.ip_prefix].append((r.valid_from, r.asn, r.country))
    want = {}
    for h in edge.hits(spark, tables).collect():
        past = [r for r in ranges[".".join(h.client_ip.split(".")[:2]) + ".0.0/16"] if r[0] <= h.ts]
        owner = max(past, key=lambda r: r[0])[1:] if past else (None, None)
        want[h.hit_id] = (h.hit_id, h.asn, *owner, None if None in (h.asn, owner[0]) else h.asn == owner[0])
    got = edge.hit_owners(spark, tables).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == set(want.values())
    assert any(w[2] for w in want.values())


def test_states_hold_across_slices_and_from_their_start(spark):
    at = lambda text: datetime.fromisoformat(f"2026-01-{text}")
    states = [("k", at("01 00:00"), 1), ("k", at("03 10:30"), 2), ("k", at("03 10:30"), 3), (None, at("01 00:00"), 9)]
    events = [("k", t, i) for i, t in enumerate([datetime(2025, 12, 31), at("01 00:00"), at("02 23:59"), at("03 10:29"), at("03 10:30"), at("03 10:59"), None])]
    events += [("other", at("02 00:00"), 7), (None, at("02 00:00"), 8), ("k", at("09 00:00"), 9), ("k", at("09 00:00"), 9)]
    found = asof_join(
        spark.createDataFrame(events, "key string, t timestamp_ntz, n int"),
        spark.createDataFrame(states, "key string, since timestamp_ntz, value int"), ["key"], "t", "since",
    )
    got = sorted((r.n, r.in_force and r.in_force.value) for r in found.collect())
    assert got == [(0, None), (1, 1), (2, 1), (3, 1), (4, 3), (5, 3), (6, None), (7, None), (8, None), (9, 3), (9, 3)]


def test_inclusions_match_sets_of_values(spark, tables):
    values, kinds, unique = {}, {}, {}
    norm = lambda v: "nan" if isinstance(v, float) and math.isnan(v) else v
    for name in ("bot_hits", "crawlers", "asn_ranges", "crawl_lines", "feed_columns", "dep_claims"):
        df = edge.table(spark, tables, name)
        rows = {tuple(tuple(v) if isinstance(v, list) else norm(v) for v in r) for r in df.collect()}
        for i, f in enumerate(df.schema.fields):
            if f.dataType.typeName() != "array":
                cells = [r[i] for r in rows if r[i] is not None]
                values[name, f.name], kinds[name, f.name] = set(cells), f.dataType
                unique[name, f.name] = len(cells) == len(set(cells))
    want = {(*a, *b, len(values[a]), unique[b]) for a in values for b in values if a != b and kinds[a] == kinds[b] and values[a] and values[a] <= values[b]}
    got = edge.column_inclusions(spark, tables).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_repaired_hits_have_one_name_and_operator_a_bot(spark, tables, scratch):
    before = edge.hits(spark, tables).collect()
    want, kept = set(), {}
    for column in ("bot_name", "operator"):
        counts = defaultdict(Counter)
        for h in before:
            if h.bot_id is not None:
                counts[h.bot_id][h[column]] += 1
        for bot, n in counts.items():
            best = min((v for v in n if v is not None), key=lambda v: (-n[v], v), default=None)
            kept[bot, column] = best
            want |= {(bot, column, v, best, k) for v, k in n.items() if v != best}
    got = edge.repaired_hits(spark, tables, f"{scratch}/out").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    after = spark.read.parquet(f"{scratch}/out")
    fixed = [h.asDict() | {c: kept[h.bot_id, c] for c in ("bot_name", "operator") if h.bot_id is not None} for h in before]
    assert after.columns == list(before[0].asDict())
    assert Counter(map(repr, (r.asDict() for r in after.collect()))) == Counter(map(repr, fixed))
    assert repair_table(after, "bot_id", ["bot_name", "operator"], f"{scratch}/again").count() == 0
    with pytest.raises(FileExistsError):
        edge.repaired_hits(spark, tables, f"{scratch}/out")
