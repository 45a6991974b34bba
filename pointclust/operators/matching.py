"""Matching the clusters of two labellings one to one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_matching(overlap: np.ndarray) -> list[int | None]:
    """For each column the row matched to it, so that the matched cells have the largest sum; None if none is left.

    Rows are taken in one by one. Each starts a cheapest chain of exchanges, measured by prices of rows and columns
    under which no cell is a bargain, that ends at a free column.
    """
    n_rows, n_columns = overlap.shape
    size = max(n_rows, n_columns)
    gain = np.zeros((size, size))
    gain[:n_rows, :n_columns] = overlap
    row_price, column_price = gain.max(axis=1, initial=0.0), np.zeros(size)
    row_of = np.full(size, -1)
    for row in range(size):
        loss, via, done = np.full(size, np.inf), np.full(size, -1), np.zeros(size, dtype=bool)
        giver, lost, column = row, 0.0, -1
        while column < 0 or row_of[column] >= 0:
            if column >= 0:
                giver = row_of[column]
            through = lost + row_price[giver] + column_price - gain[giver]
            better = ~done & (through < loss)
            loss[better], via[better] = through[better], column
            column = int(np.argmin(np.where(done, np.inf, loss)))
            lost, done[column] = loss[column], True
        eased = np.flatnonzero(done & (row_of >= 0))
        column_price[eased] += lost - loss[eased]
        row_price[row_of[eased]] -= lost - loss[eased]
        row_price[row] -= lost
        while column >= 0:
            row_of[column] = row_of[via[column]] if via[column] >= 0 else row
            column = via[column]
    return [int(r) if r < n_rows else None for r in row_of[:n_columns]]


def matched_clusters(labelled: DataFrame, first: str, second: str) -> dict[int, int | None]:
    """For each label of ``second`` the label of ``first`` matched to it, so that most rows have matched labels.

    The rows are counted in Spark; the driver gets one number for each pair of labels.
    """
    counts = labelled.where(F.col(first).isNotNull() & F.col(second).isNotNull()).groupBy(first, second).count().collect()
    a, b = sorted({r[0] for r in counts}), sorted({r[1] for r in counts})
    overlap = np.zeros((len(a), len(b)))
    for r in counts:
        overlap[a.index(r[0]), b.index(r[1])] = r[2]
    return {label: None if at is None else a[at] for label, at in zip(b, best_matching(overlap) if counts else [])}
