"""Sparse matrices of whole numbers in compressed rows, for NumPy work inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Products that one step of a multiplication expands at once.
BLOCK = 500_000


class Csr(NamedTuple):
    """Row ``i`` has ``values[starts[i]:starts[i + 1]]`` in ``columns[starts[i]:starts[i + 1]]``, in ascending order."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The matrix times a vector of whole numbers."""
        sums = np.r_[0, np.cumsum(vector[self.columns] * self.values, dtype=np.int64)]
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start … start + size - 1 of all stretches, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def from_entries(rows: np.ndarray, columns: np.ndarray, values: np.ndarray | None, n_rows: int) -> Csr:
    """The matrix whose entries are the sums of ``values`` (or counts) that share a row and a column."""
    width = int(columns.max()) + 1 if len(columns) else 1
    keys = rows.astype(np.int64) * width + columns
    order = None
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys)
        keys = keys[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    if values is None:
        sums = np.diff(np.r_[at, len(keys)])
    else:
        sums = np.add.reduceat(values if order is None else values[order], at) if len(at) else values[:0]
    keys = keys[at]
    return Csr(np.searchsorted(keys, np.arange(n_rows + 1) * width), (keys % width).astype(np.int32), sums.astype(np.int64))


def multiply(a: Csr, b: Csr, block: int = BLOCK) -> Csr:
    """``a`` · ``b`` row by row: each entry of a row of ``a`` selects a row of ``b``, and their sum is the product's row.

    Rows are taken together as long as they expand to ``block`` products at most.
    """
    reach = np.diff(b.starts)[a.columns]
    before = np.r_[0, np.cumsum(reach)][a.starts]
    n, lo, parts = len(a.starts) - 1, 0, []
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(before, before[lo] + block, side="right")) - 1)
        mine = slice(a.starts[lo], a.starts[hi])
        chosen, sizes = a.columns[mine], reach[mine]
        at = spread(b.starts[chosen], sizes)
        rows = np.repeat(np.repeat(np.arange(hi - lo), np.diff(a.starts[lo:hi + 1])), sizes)
        parts.append(from_entries(rows, b.columns[at], np.repeat(a.values[mine], sizes) * b.values[at], hi - lo))
        lo = hi
    sizes = np.concatenate([np.diff(p.starts) for p in parts]) if parts else np.empty(0, np.int64)
    return Csr(np.r_[0, np.cumsum(sizes)], *(np.concatenate([p[i] for p in parts] or [np.empty(0, np.int64)]) for i in (1, 2)))
