"""Array columns of numbers as numpy matrices.

A vector counts as usable when it is neither NULL nor empty and all its
entries are finite numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def usable(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length of every row's vector, 0 where it is unusable, and its place in the column's values."""
    starts = column.offsets.to_numpy()
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(_numbers(column)))])
    lengths = np.diff(starts)
    lengths[(np.diff(bad[starts]) > 0) | column.is_null().to_numpy(zero_copy_only=False)] = 0
    return lengths, starts[:-1]


def _numbers(column: pa.Array) -> np.ndarray:
    return column.values.cast(pa.float64()).fill_null(float("nan")).to_numpy()


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of doubles) for the usable vectors of each length."""
    if not len(column):
        return
    lengths, starts = usable(column)
    numbers = _numbers(column)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, numbers[starts[rows][:, None] + np.arange(length)]
