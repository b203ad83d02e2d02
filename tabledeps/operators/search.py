"""Counterexample-driven search for minimal functional dependencies.

The search alternates two steps until nothing is left to check:

1. **Derive candidates (driver, masks only).**  For every right-hand column
   ``A`` keep the minimal non-empty column sets that no known *refuting mask*
   contains.  A refuting mask ``G`` is a column set on which two rows that
   differ on the columns outside ``G`` are known to agree; it refutes
   ``X -> A`` for every ``X`` inside ``G`` and ``A`` outside it.  New masks
   update the candidates by Berge's transversal step: a refuted candidate is
   replaced by its extensions by one column outside the mask, and only the
   minimal sets are kept.
2. **Validate on Spark, on all rows.**  Every unchecked left side becomes one
   grouping set of a single aggregation over the encoded table.  Per group,
   ``min`` and ``max`` of every code field tell which columns are constant;
   groups where some column varies give a refuting mask (their constant
   columns), and a left side with no varying column in any group determines
   it.  Only the distinct (left side, mask) pairs reach the driver.

Every mask is sound, and every invalid candidate that is validated yields a
mask that refutes it, so the loop ends, and when it ends each candidate is a
valid FD whose proper subsets are all refuted: exactly the minimal FDs.  Masks
from a sample of the rows give the first candidates.  The
final masks also cover every failing candidate, which gives the refuted and
the valid (not necessarily minimal) dependencies without another pass.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledeps.functions.encode import GROUPING_BITS, EncodedTable, encode
from tabledeps.functions.masks import MAX_COLUMNS, bit, full_mask, is_subset, maximal, popcount, positions
from tabledeps.operators.sampling import SAMPLE_ROWS, sample_masks

# Left sides checked per aggregation job.  Each set multiplies the rows seen
# by the map-side aggregation, so very large rounds are split.
DEFAULT_SETS_PER_JOB = 128

# A pair-stripped copy costs one aggregation of all rows on two code fields,
# so it is built only when this many pending left sides would read it.
PAIR_MIN_SETS = 4


class Lattice:
    """Search state of one table (or one slice of it), masks only."""

    def __init__(self, n: int, rhs: Sequence[int], universe: int, max_lhs: int | None):
        self.n = n
        self.rhs = list(rhs)
        self.universe = universe
        self.max_lhs = max_lhs if max_lhs is not None else n
        self.cands: dict[int, set[int]] = {}
        self.valid: dict[int, set[int]] = {a: set() for a in self.rhs}
        self.neg: dict[int, list[int]] = {a: [] for a in self.rhs}
        self.masks: set[int] = set()
        for a in self.rhs:
            u = universe & ~bit(a)
            self.cands[a] = {bit(b) for b in positions(u)} if self.max_lhs >= 1 else set()

    def add_masks(self, masks: Iterable[int], rhs: Iterable[int] | None = None) -> None:
        """Refute by ``masks``; those that are known for some right sides only name them in ``rhs``."""
        if rhs is None:
            fresh = [m for m in set(masks) if m not in self.masks]
            self.masks.update(fresh)
        else:
            fresh = list(set(masks))
        if not fresh:
            return
        for a in self.rhs if rhs is None else rhs:
            ua = self.universe & ~bit(a)
            relevant = maximal(m & ua for m in fresh if not m & bit(a))
            neg = self.neg[a]
            for g in relevant:
                if any(is_subset(g, k) for k in neg):
                    continue
                neg[:] = [k for k in neg if not is_subset(k, g)]
                neg.append(g)
                self._refute(a, g, ua)

    def _refute(self, a: int, g: int, ua: int) -> None:
        cands = self.cands[a]
        refuted = [x for x in cands if is_subset(x, g)]
        if not refuted:
            return
        for x in refuted:
            if x in self.valid[a]:
                raise AssertionError("a validated dependency was refuted; masks are inconsistent")
            cands.discard(x)
        outside = positions(ua & ~g)
        fresh: set[int] = set()
        for x in refuted:
            if popcount(x) >= self.max_lhs:
                continue
            for b in outside:
                fresh.add(x | bit(b))
        if not fresh:
            return
        by_bit: dict[int, list[int]] = {}
        for z in cands:
            for p in positions(z):
                by_bit.setdefault(p, []).append(z)
        accepted: list[int] = []
        for y in sorted(fresh, key=popcount):
            dominated = False
            for p in positions(y):
                for z in by_bit.get(p, ()):
                    if z != y and is_subset(z, y):
                        dominated = True
                        break
                if dominated:
                    break
            if dominated:
                continue
            accepted.append(y)
            for p in positions(y):
                by_bit.setdefault(p, []).append(y)
        cands.update(accepted)

    def pending(self, checked: dict[int, int]) -> set[int]:
        out = set()
        for a in self.rhs:
            for x in self.cands[a]:
                if x not in self.valid[a] and x not in checked:
                    out.add(x)
        return out

    def record(self, x: int, varying: int) -> None:
        for a in self.rhs:
            if x in self.cands[a] and not varying & bit(a):
                self.valid[a].add(x)

    def resolve(self, checked: dict[int, int]) -> None:
        """Confirm candidates whose left side was already checked."""
        for a in self.rhs:
            for x in self.cands[a]:
                if x in checked and x not in self.valid[a] and not checked[x] & bit(a):
                    self.valid[a].add(x)

    def open_checked(self, checked: dict[int, int]) -> list[tuple[int, int]]:
        """Candidates already checked but neither confirmed nor refuted."""
        out = []
        for a in self.rhs:
            for x in self.cands[a]:
                if x not in self.valid[a] and x in checked:
                    out.append((x, a))
        return out

    def minimal_fds(self) -> list[tuple[int, int]]:
        return sorted((x, a) for a in self.rhs for x in self.cands[a] if x in self.valid[a])


@dataclass
class SearchResult:
    """Outcome of a search: minimal FDs and the final refuting masks per slice."""

    columns: list[str]
    rhs: list[int]
    universe: int
    max_lhs: int | None
    lattices: dict[tuple, Lattice] = field(default_factory=dict)
    slice_names: list[str] = field(default_factory=list)
    n_rounds: int = 0
    n_checked: int = 0

    def fds(self, key: tuple = ()) -> list[tuple[int, int]]:
        return self.lattices[key].minimal_fds()


def _gid(grouping_width: int, present: Iterable[int]) -> int:
    present = set(present)
    return sum(1 << (grouping_width - 1 - p) for p in range(grouping_width) if p not in present)


def _source_of(enc: EncodedTable, x: int):
    """The smallest table that can check left side ``x``.

    Returns ``("stripped", j)``, ``("pair", (i, j))``, ``("base", None)`` or
    ``("all", None)``.
    """
    best, best_rows = ("all", None), enc.n_rows
    for j in positions(x):
        if j in enc.stripped and enc.stripped_rows[j] < best_rows:
            best, best_rows = ("stripped", j), enc.stripped_rows[j]
    for pair, rows in enc.pair_rows.items():
        if rows < best_rows and is_subset(bit(pair[0]) | bit(pair[1]), x):
            best, best_rows = ("pair", pair), rows
    if enc.base is not None and x & ~enc.base_cols == 0 and enc.base_rows < best_rows:
        best = ("base", None)
    return best


def _plan_pair_strips(enc: EncodedTable, sets: Sequence[int]) -> None:
    """Build pair-stripped copies for left sides that would read all rows.

    For each such left side the pair of its two columns with the most
    distinct values is the most likely to be near-unique.  A pair is tried
    once, and only when at least ``PAIR_MIN_SETS`` pending left sides would
    use it and its columns have enough distinct values to make most pairs
    unique.
    """
    wanted: dict[tuple[int, int], int] = {}
    for x in sets:
        if _source_of(enc, x)[0] != "all":
            continue
        cols = sorted(positions(x), key=lambda i: enc.n_distinct[i], reverse=True)
        if len(cols) < 2:
            continue
        i, j = cols[0], cols[1]
        if enc.n_distinct[i] * enc.n_distinct[j] < 2 * enc.n_rows:
            continue
        key = (min(i, j), max(i, j))
        if key not in enc.pairs_tried:
            wanted[key] = wanted.get(key, 0) + 1
    for key, count in sorted(wanted.items(), key=lambda kv: -kv[1]):
        if count >= PAIR_MIN_SETS:
            enc.strip_pair(*key)


def _const_masks(enc: EncodedTable, on_base: bool) -> list[Column]:
    """Per group, the columns whose code fields are all constant, as masks ``_c0, _c1, ...`` of ``MAX_COLUMNS`` columns each."""
    flags = []
    for j in range(len(enc.columns)):
        cond = None
        for f in enc.fields[j]:
            if on_base and not enc.base_cols & bit(j):
                c = F.min(f"mn_{f}") == F.max(f"mx_{f}")
            else:
                c = F.min(f) == F.max(f)
            cond = c if cond is None else (cond & c)
        flags.append(F.when(cond, F.lit(bit(j % MAX_COLUMNS))).otherwise(F.lit(0)).cast("long"))
    words = [flags[k : k + MAX_COLUMNS] for k in range(0, len(flags), MAX_COLUMNS)]
    return [reduce(Column.__add__, word).alias(f"_c{w}") for w, word in enumerate(words)]


def _groupable(enc: EncodedTable, by_source: dict[tuple, list[int]]) -> Iterator[tuple[tuple, list[int]]]:
    """The left sides of each source in parts whose fields fit one grouping id; a wider left side is a part of its own."""
    for source, group in by_source.items():
        part, held = [], 0
        for x in group:
            width = len(enc.slice_cols) + sum(len(enc.fields[i]) for i in positions(held | x))
            if part and width > GROUPING_BITS:
                yield source, part
                part, held = [], 0
            part.append(x)
            held |= x
        yield source, part


def validate_sets(enc: EncodedTable, sets: Sequence[int]) -> list[tuple[tuple, int, int]]:
    """Check left sides ``sets`` on all rows of ``enc``.

    Returns distinct ``(slice key, left side, constant mask)`` for every group
    in which some column varies.  A left side missing for a slice has no
    varying column there.  Each left side is aggregated over the smallest
    table able to answer it (a stripped table of one of its columns or of a
    pair of them, the low-cardinality pre-aggregate, or all rows); the
    per-source aggregations are united into one job.
    """
    n = len(enc.columns)
    slice_cols = enc.slice_cols
    full = full_mask(n)
    words = [f"_c{w}" for w in range(-(-n // MAX_COLUMNS))]
    _plan_pair_strips(enc, sets)
    by_source: dict[tuple, list[int]] = {}
    for x in sets:
        by_source.setdefault(_source_of(enc, x), []).append(x)
    parts = []
    decoders: list[dict[int, int]] = []
    for (kind, j), group in _groupable(enc, by_source):
        on_base = kind == "base"
        if kind == "stripped":
            table = enc.stripped[j]
        elif kind == "pair":
            table = enc.pair_stripped[j]
        elif on_base:
            table = enc.base
        else:
            table = enc.df
        held = reduce(int.__or__, group)
        key_fields = slice_cols + [f for i in positions(held) for f in enc.fields[i]]
        width = len(key_fields)
        pos_of = {f: k for k, f in enumerate(key_fields)}
        const = _const_masks(enc, on_base)
        if width <= GROUPING_BITS:
            gid_to_set = {}
            spec = []
            for x in group:
                cols = slice_cols + [f for i in positions(x) for f in enc.fields[i]]
                gid_to_set[_gid(width, [pos_of[c] for c in cols])] = x
                spec.append(cols)
            agg = table.groupingSets(spec, *key_fields).agg(F.grouping_id().alias("_g"), *const)
            # The grouping id is turned back into the left side on the driver,
            # after the distinct rows arrive, which keeps the plan small.
            grouped = agg.select(*slice_cols, F.lit(len(parts)).alias("_p"), F.col("_g").alias("_x"), *words)
            decoders.append(gid_to_set)
        else:
            grouped = _validate_exploded(enc, table, group, const, key_fields)
            grouped = grouped.select(*slice_cols, F.lit(len(parts)).alias("_p"), "_x", *words)
            decoders.append(dict(enumerate(group)))
        varies = [F.col(w) != F.lit(full >> k * MAX_COLUMNS & full_mask(MAX_COLUMNS)) for k, w in enumerate(words)]
        parts.append(grouped.where(reduce(Column.__or__, varies)))
    united = parts[0]
    for p in parts[1:]:
        united = united.unionByName(p)
    rows = united.distinct().collect()
    out = []
    for r in rows:
        constant = sum(int(r[w]) << k * MAX_COLUMNS for k, w in enumerate(words))
        out.append((tuple(r[c] for c in slice_cols), decoders[r["_p"]][int(r["_x"])], constant))
    return out


def _validate_exploded(enc: EncodedTable, table: DataFrame, sets: Sequence[int], const, key_fields) -> DataFrame:
    """Same as the grouping-sets form, for more than 64 key fields; ``_x`` is the place in ``sets``."""
    slice_cols = enc.slice_cols
    ids = F.explode(F.array(*[F.lit(k) for k in range(len(sets))])).alias("_x")
    exploded = table.select("*", ids)
    owner = {f: j for j in range(len(enc.columns)) for f in enc.fields[j]}
    keys = []
    for f in key_fields:
        if f in owner:
            members = [k for k, x in enumerate(sets) if x & bit(owner[f])]
            keys.append(F.when(F.col("_x").isin(members), F.col(f)).alias(f"_k_{f}"))
    keyed_cols = [c for c in exploded.columns if c != "_x"]
    keyed = exploded.select(*keyed_cols, "_x", *keys)
    return keyed.groupBy(*slice_cols, "_x", *[f"_k_{f}" for f in key_fields if f in owner]).agg(*const)


def slice_keys(enc: EncodedTable) -> list[tuple]:
    if not enc.slice_cols:
        return [()]
    rows = enc.df.select(*enc.slice_cols).distinct().collect()
    return [tuple(r) for r in rows]


def search(
    enc: EncodedTable,
    rhs: Sequence[int] | None = None,
    lhs_universe: int | None = None,
    max_lhs: int | None = None,
    sets_per_job: int = DEFAULT_SETS_PER_JOB,
    state: dict | None = None,
    on_progress: Callable[[dict], None] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> SearchResult:
    """Run the search on an encoded table; see the module docstring.

    A search of a whole table starts from the refuting masks of ``sample_rows``
    rows (0 for none); every candidate left is still checked on all rows.

    ``state`` resumes from saved progress (the refuting masks and the checked
    left sides, which determine the candidates), and ``on_progress``
    receives that state after every validation job.
    """
    n = len(enc.columns)
    rhs = list(range(n)) if rhs is None else list(rhs)
    universe = full_mask(n) if lhs_universe is None else lhs_universe
    result = SearchResult(columns=enc.columns, rhs=rhs, universe=universe, max_lhs=max_lhs)
    keys = slice_keys(enc)
    lattices = {k: Lattice(n, rhs, universe, max_lhs) for k in keys}
    checked: dict[tuple, dict[int, int]] = {k: {} for k in keys}
    if state:
        for k in keys:
            name = _key_name(k)
            lattices[k].add_masks(state.get("masks", {}).get(name, []))
            checked[k].update({int(x): int(v) for x, v in state.get("checked", {}).get(name, {}).items()})
    elif not enc.slice_cols:
        lattices[()].add_masks(sample_masks(enc, sample_rows))
    while True:
        todo: set[int] = set()
        for k, lat in lattices.items():
            lat.resolve(checked[k])
            todo |= lat.pending(checked[k])
        if not todo:
            break
        result.n_rounds += 1
        ordered = sorted(todo, key=lambda x: (popcount(x), x))
        for start in range(0, len(ordered), sets_per_job):
            batch = ordered[start : start + sets_per_job]
            rows = validate_sets(enc, batch)
            result.n_checked += len(batch)
            varying: dict[tuple, dict[int, int]] = {}
            masks: dict[tuple, list[int]] = {}
            full = full_mask(n)
            for key, x, c in rows:
                varying.setdefault(key, {}).setdefault(x, 0)
                varying[key][x] |= full & ~c
                masks.setdefault(key, []).append(c)
            for k, lat in lattices.items():
                lat.add_masks(masks.get(k, ()))
                vk = varying.get(k, {})
                for x in batch:
                    v = vk.get(x, 0)
                    checked[k][x] = v
                    lat.record(x, v)
            if on_progress is not None:
                on_progress(
                    {
                        "masks": {_key_name(k): sorted(lat.masks) for k, lat in lattices.items()},
                        "checked": {_key_name(k): {str(x): v for x, v in checked[k].items()} for k in keys},
                    }
                )
    for k, lat in lattices.items():
        left = lat.open_checked(checked[k])
        if left:
            raise AssertionError(f"search left checked candidates open: {left[:5]}")
    result.lattices = lattices
    return result


def _key_name(key: tuple) -> str:
    return json.dumps([str(v) for v in key])


def run_search(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rhs: Sequence[str] | None = None,
    max_lhs: int | None = None,
    slice_cols: Sequence[str] | None = None,
    lhs_columns: Sequence[str] | None = None,
    state: dict | None = None,
    on_progress: Callable[[dict], None] | None = None,
    known: dict[int, list[int]] | None = None,
) -> SearchResult:
    """Encode ``df`` and search it; the encoded copy is released afterwards.

    ``known`` gives refuting masks per right side, found on some of the rows before.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    if max_lhs is not None and max_lhs < 1:
        raise ValueError("max_lhs must be at least 1")
    from tabledeps.operators.passes import search_in_passes

    in_passes = not slice_cols and len(columns) <= MAX_COLUMNS
    enc = encode(df, columns, slice_cols=slice_cols, reread=not in_passes)
    try:
        index = {c: i for i, c in enumerate(columns)}
        rhs_idx = [index[c] for c in rhs] if rhs is not None else None
        universe = None
        if lhs_columns is not None:
            universe = 0
            for c in lhs_columns:
                universe |= bit(index[c])
        find = partial(search_in_passes, known=known) if in_passes else search
        res = find(enc, rhs=rhs_idx, lhs_universe=universe, max_lhs=max_lhs, state=state, on_progress=on_progress)
        res.slice_names = list(slice_cols or [])
        return res
    finally:
        enc.release()
