"""Search for minimal functional dependencies in one pass over the rows per column.

Two rows that agree on a left side agree on each of its columns.  When the
rows are dealt to tasks by the values of one column, every left side that
holds this column can therefore be decided inside the tasks, however many
left sides there are; the rows are shuffled once.

The left-side columns are put in order, from the one whose most frequent
value has the fewest rows to the one with the most.  The passes go through
them from the last to the first.  A pass decides the left sides that hold its
column and otherwise only later ones, whose own left sides are settled by
then.  Each task starts from the candidates known so far, splits its rows by
them, and extends each candidate that fails, until all it has left hold on
its rows.  The refuting masks it found go to the driver, where those of all
tasks together leave exactly the dependencies that hold in every task.

Where the remaining columns have few distinct tuples, the rows are combined
to these tuples first, so a frequent value costs one row per tuple.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledeps.functions.encode import EncodedTable
from tabledeps.functions.masks import bit, full_mask, mask_of, positions
from tabledeps.operators.sampling import SAMPLE_ROWS, agreeing_neighbours, largest_masks, sample_masks
from tabledeps.operators.search import Lattice, SearchResult

# Rows dealt to one task, when no value is more frequent.
ROWS_PER_TASK = 150_000

# Rows are combined when their distinct tuples are estimated at most this share of them.
COMBINED_SHARE = 0.3


def _repeated(rows: np.ndarray, groups: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of rows by a column; rows left alone are dropped."""
    if not len(rows):
        return rows, groups
    groups, found = pd.factorize(groups * (codes.max() + 1) + codes[rows])
    kept = np.bincount(groups, minlength=len(found))[groups] > 1
    return rows[kept], groups[kept]


def _split(codes: dict[int, np.ndarray], paths: Sequence[tuple[int, ...]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each path of columns, the rows that share their values with another row, and their groups.

    Paths with the same beginning, next to each other in ``paths``, share its groups.
    """
    n_rows = len(next(iter(codes.values())))
    steps = [(np.arange(n_rows), np.zeros(n_rows, dtype=np.int64))]
    last: tuple[int, ...] = ()
    for path in paths:
        same = 0
        while same < min(len(last), len(path)) and last[same] == path[same]:
            same += 1
        del steps[same + 1 :]
        for j in path[same:]:
            steps.append(_repeated(*steps[-1], codes[j]))
        last = path
        yield steps[-1]


def _agreeing(codes: dict[int, np.ndarray], varying: np.ndarray, rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Distinct masks of the columns on which neighbours within a group agree."""
    order = np.argsort(groups, kind="stable")
    rows, groups = rows[order], groups[order]
    same = groups[1:] == groups[:-1]
    left, right = rows[:-1][same], rows[1:][same]
    masks = np.zeros(len(left), dtype=np.int64)
    for j, column in codes.items():
        masks |= (column[left] == column[right]).astype(np.int64) << j
    return np.unique(masks & ~(varying[left] | varying[right]))


def refuting_masks(codes: dict[int, np.ndarray], varying: np.ndarray, lattice: Lattice, order: Sequence[int]) -> np.ndarray:
    """Masks that refute every candidate of ``lattice`` with column ``order[0]`` that fails on these rows, and the sets that follow.

    ``codes`` holds the columns as small numbers.  A row may stand for several
    that differ on the columns in its mask ``varying``.
    """
    n, full = lattice.n, mask_of(codes)
    found = np.unique(full & ~varying)
    found = found[found != full]
    lattice.add_masks(found.tolist())
    every = [found]
    place = {j: k for k, j in enumerate(order)}
    checked: set[int] = set()
    while todo := {x for a in lattice.rhs for x in lattice.cands[a] if x & bit(order[0])} - checked:
        checked |= todo
        paths = sorted(tuple(sorted(positions(x), key=place.get)) for x in todo)
        masks = [_agreeing(codes, varying, *split) for split in _split(codes, paths) if len(split[0])]
        if masks:
            found = np.unique(np.concatenate(masks))
            found = largest_masks(found[found != full], n)
            lattice.add_masks(found.tolist())
            every.append(found)
    return largest_masks(np.unique(np.concatenate(every)), n)


def minimal_within(codes: dict[int, np.ndarray], lattice: Lattice, order: Sequence[int]) -> None:
    """Leave in ``lattice`` the minimal dependencies of these rows, which are whole in one task."""
    place, nothing = {j: k for k, j in enumerate(order)}, np.zeros(len(codes[order[0]]), dtype=np.int64)
    some = [[codes[j][:SAMPLE_ROWS]] for j in sorted(codes)]
    lattice.add_masks(largest_masks(agreeing_neighbours(some), lattice.n).tolist())
    checked: set[int] = set()
    while todo := {x for a in lattice.rhs for x in lattice.cands[a]} - checked:
        checked |= todo
        paths = sorted(tuple(sorted(positions(x), key=place.get)) for x in todo)
        masks = [_agreeing(codes, nothing, *split) for split in _split(codes, paths) if len(split[0])]
        if masks:
            found = np.unique(np.concatenate(masks))
            lattice.add_masks(largest_masks(found[found != full_mask(lattice.n)], lattice.n).tolist())


def small_codes(table: pa.Table, fields: Sequence[str]) -> np.ndarray:
    """One column, which may have several fields, as small numbers."""
    codes = np.zeros(table.num_rows, dtype=np.int64)
    for f in fields:
        part = pd.factorize(table[f].to_numpy())[0]
        codes = pd.factorize(codes * (part.max() + 1) + part)[0]
    return codes


def _decide(fields: dict[int, list[str]], lattice: Lattice, order: Sequence[int]) -> Callable:
    """The work of one task of a pass."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        codes = {j: small_codes(table, of_column) for j, of_column in fields.items()}
        masks = refuting_masks(codes, table["_v"].to_numpy(), lattice, order)
        yield pa.RecordBatch.from_arrays([pa.array(masks)], names=["mask"])

    return decide


def _combined(rows: DataFrame, enc: EncodedTable, by: Sequence[int], others: Sequence[int]) -> DataFrame:
    """One row per distinct tuple of the columns ``by``; ``_v`` marks the ``others`` that differ within it."""
    keys = [f for j in by for f in enc.fields[j]]
    rest = [f for j in others for f in enc.fields[j]]
    ends = [e for f in rest for e in (F.min(f).alias(f), F.max(f).alias(f"_max_{f}"))]
    grouped = rows.groupBy(*keys).agg(F.bit_or("_v").alias("_v"), *ends)
    varying = F.col("_v")
    for j in others:
        for f in enc.fields[j]:
            varying = varying.bitwiseOR(F.when(F.col(f) != F.col(f"_max_{f}"), F.lit(bit(j))).otherwise(F.lit(0)).cast("long"))
    return grouped.select(*keys, *rest, varying.alias("_v"))


def _first_combined(enc: EncodedTable, order: Sequence[int]) -> int:
    """The place in ``order`` from which on the columns have few distinct tuples."""
    fields, estimates = [], []
    for j in reversed(order):
        fields = fields + enc.fields[j]
        estimates.append(F.approx_count_distinct(F.xxhash64(*fields), 0.05))
    counts = enc.df.agg(*estimates).collect()[0]
    return len(order) - sum(c <= COMBINED_SHARE * enc.n_rows for c in counts)


def search_in_passes(
    enc: EncodedTable,
    rhs: Sequence[int] | None = None,
    lhs_universe: int | None = None,
    max_lhs: int | None = None,
    state: dict | None = None,
    on_progress: Callable[[dict], None] | None = None,
    sample_rows: int | None = None,
    known: dict[int, list[int]] | None = None,
) -> SearchResult:
    """All minimal FDs of an encoded table of at most 63 columns, without slices; see the module docstring.

    ``on_progress`` receives, after every pass, a state from which a later call can go on.
    """
    n = len(enc.columns)
    rhs = list(range(n)) if rhs is None else list(rhs)
    universe = full_mask(n) if lhs_universe is None else lhs_universe
    lattice = Lattice(n, rhs, universe, max_lhs)
    order = sorted(positions(universe), key=lambda j: (enc.largest[j], -enc.n_distinct[j], j))
    result = SearchResult(columns=enc.columns, rhs=rhs, universe=universe, max_lhs=max_lhs, lattices={(): lattice})
    for a, masks in (known or {}).items():
        lattice.add_masks(masks, [a])
    done = 0
    if state and state.get("order") == order:
        done = state["done"]
        for a, masks in state["refuting"].items():
            lattice.add_masks(masks, [int(a)])
    else:
        lattice.add_masks(sample_masks(enc, SAMPLE_ROWS if sample_rows is None else sample_rows))
    if enc.n_rows > 1 and order:
        rows = enc.df.withColumn("_v", F.lit(0).cast("long"))
        first = _first_combined(enc, order)
        few = None
        if first < len(order):
            few = _combined(rows, enc, order[first:], [j for j in range(n) if j not in order[first:]])
            few = few.persist(StorageLevel.MEMORY_AND_DISK)
        for k in reversed(range(len(order) - done)):
            _pass(enc, lattice, order[k:], few if k >= first else None, result)
            if on_progress is not None:
                refuting = {str(a): lattice.neg[a] for a in rhs}
                on_progress({"order": order, "done": len(order) - k, "refuting": refuting})
        if few is not None:
            few.unpersist()
    for a in rhs:
        lattice.valid[a] = set(lattice.cands[a])
    return result


def _pass(enc: EncodedTable, lattice: Lattice, order: Sequence[int], few: DataFrame | None, result: SearchResult) -> None:
    """Settle the left sides that hold ``order[0]`` and otherwise only columns of ``order``."""
    pivot, within = order[0], mask_of(order)
    local = Lattice(lattice.n, lattice.rhs, within, lattice.max_lhs)
    local.cands = {a: {x for x in lattice.cands[a] if x & ~within == 0} for a in lattice.rhs}
    local.rhs = [a for a in lattice.rhs if any(x & bit(pivot) for x in local.cands[a])]
    if not local.rhs:
        return
    result.n_rounds += 1
    result.n_checked += len({x for a in local.rhs for x in local.cands[a] if x & bit(pivot)})
    others = [a for a in local.rhs if not within & bit(a)]
    fields = {j: enc.fields[j] for j in (*order, *others)}
    if few is not None:
        rows = _combined(few, enc, order, others)
    else:
        rows = enc.stripped.get(pivot, enc.df).withColumn("_v", F.lit(0).cast("long"))
    tasks = -(-enc.stripped_rows.get(pivot, enc.n_rows) // ROWS_PER_TASK)
    dealt = rows.select(*[f for of_column in fields.values() for f in of_column], "_v").repartition(max(tasks, 1), *enc.fields[pivot])
    found = dealt.mapInArrow(_decide(fields, local, order), "mask long").distinct().collect()
    if found:
        masks = np.array([r["mask"] for r in found], dtype=np.int64)
        lattice.add_masks(largest_masks(masks, lattice.n).tolist(), local.rhs)
