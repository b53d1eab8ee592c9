"""Products of sparse rows with a dense table, for use inside tasks.

Rows of equal length are multiplied together, so the work is done by a few matrix
products and not row by row, and what they gather from the table stays small.
"""

from __future__ import annotations

import numpy as np

# Entries multiplied at a time; with a hundred columns they take less than 1 MB, which a core's cache holds.
BATCH_ENTRIES = 1024


def batches_by_size(sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(rows, entries)`` of sparse rows that own the next ``sizes[i]`` entries each.

    ``entries`` has a line per row; all rows of a batch are equally long, and empty rows are left out.
    """
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(sizes, kind="stable")
    lengths, first = np.unique(sizes[order], return_index=True)
    found = []
    for size, rows in zip(lengths.tolist(), np.split(order, first[1:])):
        step = max(1, BATCH_ENTRIES // max(size, 1))
        for at in range(0, len(rows) if size else 0, step):
            some = rows[at : at + step]
            found.append((some, starts[some][:, None] + np.arange(size)))
    return found


def weighted_sums(
    batches: list[tuple[np.ndarray, np.ndarray]], count: int, values: np.ndarray, at: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """For each of ``count`` rows the sum of ``values[e] * table[at[e]]`` over its entries ``e``."""
    sums = np.zeros((count, table.shape[1]))
    for rows, entries in batches:
        sums[rows] = (values[entries][:, None, :] @ table[at[entries]])[:, 0]
    return sums
