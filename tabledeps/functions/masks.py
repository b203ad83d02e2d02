"""Column sets as bit masks.

A column set over a fixed column list is a Python int whose bit ``i`` stands
for the ``i``-th column.  Masks are what the dependency search keeps on the
driver; they never hold row data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_COLUMNS = 63


def bit(i: int) -> int:
    return 1 << i


def mask_of(positions: Iterable[int]) -> int:
    m = 0
    for p in positions:
        m |= 1 << p
    return m


def positions(mask: int) -> list[int]:
    out = []
    i = 0
    while mask:
        if mask & 1:
            out.append(i)
        mask >>= 1
        i += 1
    return out


def popcount(mask: int) -> int:
    return bin(mask).count("1")


def is_subset(a: int, b: int) -> bool:
    """True when every column of ``a`` is in ``b``."""
    return a & ~b == 0


def names_of(mask: int, columns: Sequence[str]) -> list[str]:
    return [columns[i] for i in positions(mask)]


def mask_from_names(names: Iterable[str], columns: Sequence[str]) -> int:
    index = {c: i for i, c in enumerate(columns)}
    return mask_of(index[n] for n in names)


def full_mask(n: int) -> int:
    return (1 << n) - 1


def maximal(masks: Iterable[int]) -> list[int]:
    """The masks not strictly contained in another one."""
    ordered = sorted(set(masks), key=popcount, reverse=True)
    kept: list[int] = []
    for m in ordered:
        if not any(is_subset(m, k) for k in kept):
            kept.append(m)
    return kept


def minimal(masks: Iterable[int]) -> list[int]:
    """The masks that strictly contain no other one."""
    ordered = sorted(set(masks), key=popcount)
    kept: list[int] = []
    for m in ordered:
        if not any(is_subset(k, m) for k in kept):
            kept.append(m)
    return kept


def check_width(n: int) -> None:
    if n > MAX_COLUMNS:
        raise ValueError(
            f"at most {MAX_COLUMNS} columns can be combined at once, got {n}; "
            "pass a column subset"
        )


def bit_col(i: Column) -> Column:
    """``1 << i`` as a bigint column (powers of two are exact in a double)."""
    return F.pow(F.lit(2.0), i).cast("long")


def not_bits(c: Column) -> Column:
    """Bitwise complement of a bigint column."""
    return F.bitwise_not(c)
