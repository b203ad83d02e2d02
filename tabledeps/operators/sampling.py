"""Refuting masks from a sample, so that a search starts near its answer.

Two rows that agree on a column set and differ outside of it refute every
dependency from within the set to outside of it.  A bounded sample is sorted
by several column orders; neighbours in a sort agree on much, so comparing
them finds large masks.  Masks from a sample refute on the whole table too,
but confirm nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabledeps.functions.encode import EncodedTable
from tabledeps.functions.masks import MAX_COLUMNS

SAMPLE_ROWS = 50_000
NEIGHBOURS = 3


def agreeing_neighbours(columns: Sequence[Sequence[np.ndarray]]) -> np.ndarray:
    """Distinct masks of the columns on which rows agree that lie next to each other in some sort order.

    A column is a list of fields that must all be equal.  Equal rows give no mask.
    """
    n, rows = len(columns), len(columns[0][0])
    codes = [np.unique(np.stack(fields), axis=1, return_inverse=True)[1].reshape(-1) for fields in columns]
    few_first = sorted(range(n), key=lambda j: codes[j].max(initial=0))
    found = [np.zeros(0, dtype=np.int64)]
    for first in range(n):
        others = [j for j in few_first if j != first]
        for order in (others, others[::-1]):
            at = np.lexsort([codes[j] for j in (*order[::-1], first)])
            for step in range(1, min(NEIGHBOURS, rows - 1) + 1):
                masks = np.zeros(rows - step, dtype=np.int64)
                for j in range(n):
                    masks |= (codes[j][at[step:]] == codes[j][at[:-step]]).astype(np.int64) << j
                found.append(np.unique(masks))
    masks = np.unique(np.concatenate(found))
    return masks[masks != (1 << n) - 1]


def largest_masks(masks: np.ndarray, n: int) -> np.ndarray:
    """The masks that matter: for some column outside of it, no other mask without that column holds the mask."""
    masks = masks[np.argsort(-np.bitwise_count(masks), kind="stable")]
    needed = np.zeros(len(masks), dtype=bool)
    for a in range(n):
        left = np.flatnonzero(masks >> a & 1 == 0)
        while len(left):
            needed[left[0]] = True
            left = left[masks[left] & ~masks[left[0]] != 0]
    return masks[needed]


def sample_masks(enc: EncodedTable, rows: int = SAMPLE_ROWS) -> list[int]:
    """Refuting masks from about ``rows`` rows of an encoded table; only masks reach the driver.

    Tables of more than ``MAX_COLUMNS`` columns give none.
    """
    if rows < 2 or enc.n_rows < 2 or len(enc.columns) > MAX_COLUMNS:
        return []
    fields, n = enc.fields, len(enc.columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        sample = pa.Table.from_batches(batches)
        columns = [[sample[f].to_numpy() for f in of_column] for of_column in fields]
        masks = largest_masks(agreeing_neighbours(columns), n)
        yield pa.RecordBatch.from_arrays([pa.array(masks)], names=["mask"])

    codes = enc.df.select(*[f for of_column in fields for f in of_column])
    share = min(1.0, rows / enc.n_rows)
    sample = codes if share == 1.0 else codes.where(F.rand(seed=1) < share)
    return [r["mask"] for r in sample.repartition(1).mapInArrow(compare, "mask long").collect()]
