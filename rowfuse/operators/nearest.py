"""Exact distances between two blocks of vectors, found by way of matrix products.

A product in single precision gives a lower bound of every squared distance. It
only discards pairs; those that may count are measured in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Left rows and right rows of one tile; pairs of one product with all right rows; pairs measured at once.
ROWS, COLUMNS, PAIRS, MEASURED = 512, 4096, 1 << 22, 1 << 17


def matrix(rows: pa.Table, column: str = "vec", kind: type = np.float64) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    flat = rows.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(kind).reshape(rows.num_rows, -1) if rows.num_rows else np.empty((0, 0))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    diff = a - b
    return np.sqrt(np.einsum("ij,ij->i", diff, diff))


def measured(a: np.ndarray, b: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Distances of the given pairs, a bounded number at a time."""
    found = np.empty(len(rows))
    for s in range(0, len(rows), MEASURED):
        found[s : s + MEASURED] = distances(a[rows[s : s + MEASURED]], b[columns[s : s + MEASURED]])
    return found


class Bounds:
    """Lower bounds of squared distances, less a constant for each left row.

    ``a[i]`` and ``b[c]`` are at least ``sqrt(tile(...)[i, c] + own[i])`` apart; the bound
    is too low by at most ``slack * (|a|^2 + |b|^2)``.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        left, right = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
        largest = max(left.max(initial=0.0), right.max(initial=0.0))
        kind = np.float32 if 1e-20 < largest < 1e30 else np.float64
        error = (a.shape[1] + 8) * 1.2e-7
        self.own, self.slack = left * (1.0 - error), 2.0 * error
        self.squares, self.largest = left, right.max(initial=0.0)
        self.left = np.column_stack([-2.0 * a, np.ones(len(a))]).astype(kind)
        self.right = np.ascontiguousarray(np.column_stack([b, right * (1.0 - error)]).T, dtype=kind)

    def tile(self, s: int, at: int) -> np.ndarray:
        return self.left[s : s + ROWS] @ self.right[:, at : at + COLUMNS]

    def limit(self, s: int, squared: np.ndarray) -> np.ndarray:
        """What a tile's values are at most where the squared distance is at most ``squared``."""
        exact = squared * (1.0 + 1e-12) + 1e-30 - self.own[s : s + ROWS]
        return np.nextafter(exact.astype(self.left.dtype), self.left.dtype.type(np.inf))[:, None]

    def certain(self, s: int, squared: np.ndarray) -> np.ndarray:
        """Where a tile's values are below this, the squared distance surely is below ``squared``."""
        error = self.slack * (self.squares[s : s + ROWS] + self.largest)
        exact = squared * (1.0 - 1e-12) - 1e-30 - self.own[s : s + ROWS] - error
        return np.nextafter(exact.astype(self.left.dtype), self.left.dtype.type(-np.inf))[:, None]

    def reach(self, s: int, low: np.ndarray) -> np.ndarray:
        """Values of rows from ``s`` on that are at most as far away as those with value ``low`` may be.

        No row that is as near has a greater value.
        """
        rows = slice(s, s + len(low))
        exact = low + self.slack * (self.squares[rows] + self.largest)
        exact += 1e-12 * (np.abs(exact) + self.squares[rows]) + 1e-30
        return np.nextafter(exact.astype(self.left.dtype), self.left.dtype.type(np.inf))[:, None]


def nearest(a: np.ndarray, b: np.ndarray, k: int, holder: np.ndarray | None = None,
            place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of ``b`` for every row of ``a``, equally near ones in their order.

    With ``holder`` only those count whose holder is greater than the left row's ``place``.
    Returns the number found for each left row and, one left row after the other, the
    positions in ``b`` and the distances.
    """
    counts, positions, lengths = np.zeros(len(a), np.int64), [], []
    k = min(k, len(b))
    if not k or not len(a):
        return counts, np.empty(0, np.int64), np.empty(0)
    if holder is not None and holder.min() > place.max():
        holder = None  # all of them count
    bounds, step = Bounds(a, b), max(1, PAIRS // len(b))
    # Of the smallest bounds in each of some groups, k limit the distance of the k nearest rows.
    groups = min(len(b), 8 * k)
    for s in range(0, len(a), step):
        low = bounds.left[s : s + step] @ bounds.right
        n = len(low)
        if holder is not None:
            low[holder <= place[s : s + n, None]] = np.inf
        size = len(b) // groups
        least = low[:, : size * groups].reshape(n, size, groups).min(axis=1)
        hits = np.flatnonzero(low <= bounds.reach(s, np.partition(least, k - 1, axis=1)[:, k - 1]))
        rows, columns = hits // len(b), hits % len(b)
        if holder is not None:
            counting = holder[columns] > place[s + rows]
            rows, columns = rows[counting], columns[counting]
        dist = measured(a[s : s + n], b, rows, columns)
        order = np.lexsort((columns, dist, rows))
        found = np.bincount(rows, minlength=n)
        order = order[np.arange(len(rows)) - np.repeat(np.cumsum(found) - found, found) < k]
        counts[s : s + n] = np.minimum(found, k)
        positions.append(columns[order])
        lengths.append(dist[order])
    return counts, np.concatenate(positions), np.concatenate(lengths)


class Cells:
    """Rows in cells of near ones, so that searches leave out cells that are surely too far away."""

    def __init__(self, rows: np.ndarray, size: int = 256):
        centred, self.cell = rows - rows.mean(axis=0), np.zeros(len(rows), np.int64)
        # Along the principal axes, halving at the widest one separates distant rows soonest.
        along = centred @ np.linalg.eigh(centred.T @ centred)[1]
        waiting, cells = [np.arange(len(rows))], []
        while waiting:
            part = waiting.pop()
            if len(part) <= size:
                self.cell[part] = len(cells)
                cells.append(part)
            else:
                order = np.argpartition(along[part, np.ptp(along[part], axis=0).argmax()], len(part) // 2)
                waiting += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        self.centres = np.array([rows[part].mean(axis=0) for part in cells])
        self.radii = np.array([distances(rows[part], c).max() for part, c in zip(cells, self.centres)])

    def around(self, a: np.ndarray, k: int, free: np.ndarray) -> np.ndarray:
        """Those of the positions ``free`` that may be among the ``k`` nearest of them for some row of ``a``."""
        counts, needed = np.bincount(self.cell[free], minlength=len(self.centres)), np.zeros(len(self.centres), bool)
        right = np.einsum("ij,ij->i", self.centres, self.centres)
        for s in range(0, len(a), ROWS):
            part = a[s : s + ROWS]
            left = np.einsum("ij,ij->i", part, part)
            apart = np.sqrt(np.maximum(left[:, None] + right - 2.0 * (part @ self.centres.T), 0.0))
            margin = self.radii + 1e-6 * np.sqrt(left.max() + right.max())  # more than rounding may take away
            order = (apart + margin).argsort(axis=1)
            last = (counts[order].cumsum(axis=1) < min(k, len(free))).sum(axis=1)
            reach = (apart + margin)[np.arange(len(part)), order[np.arange(len(part)), last]]
            needed |= (apart - margin <= reach[:, None]).any(axis=0)
        return free[needed[self.cell[free]]]


def serve_in_order(a: np.ndarray, b: np.ndarray, batch: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Each row of ``a`` in turn takes the nearest row of ``b`` that is left, the first of equally near ones.

    Returns positions in ``b`` and distances, for as many rows as there are on both sides.
    The work for a row doesn't depend on how many earlier rows wanted the same ones.
    """
    served = min(len(a), len(b))
    picks, lengths, free = np.empty(served, np.int64), np.empty(served), np.ones(len(b), bool)
    cells = Cells(b) if served else None
    for start in range(0, served, batch):
        part = a[start : min(served, start + batch)]
        # Earlier rows of the batch take fewer rows than it has, so one of so many nearest ones is left.
        pool = cells.around(part, len(part), np.flatnonzero(free))
        rows = b[pool]
        bounds, step = Bounds(part, rows), max(1, PAIRS // len(pool))
        never = np.finfo(bounds.right.dtype).max
        for s in range(0, len(part), step):
            low = bounds.left[s : s + step] @ bounds.right
            for i, values in enumerate(low, s):
                near = np.flatnonzero(values <= bounds.reach(i, values.min(keepdims=True))[0])
                dist = distances(rows[near], part[i])
                at = dist.argmin()
                picks[start + i], lengths[start + i] = pool[near[at]], dist[at]
                # Taken: no later row finds it near.
                low[:, near[at]] = bounds.right[-1, near[at]] = never
        free[picks[start : start + len(part)]] = False
    return picks, lengths
