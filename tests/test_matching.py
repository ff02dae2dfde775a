"""Greedy matching against a sequential loop, on small inputs full of ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from rowfuse.operators.nearest import nearest


def brute_greedy(left, right, left_blocks=None, right_blocks=None):
    """Sequential reference: each left row takes the nearest unused right row."""
    used = set()
    out = []
    for i, a in enumerate(left):
        best, best_j = None, None
        for j, b in enumerate(right):
            if j in used:
                continue
            if left_blocks is not None and left_blocks[i] != right_blocks[j]:
                continue
            d = float(np.sqrt(np.sum((np.asarray(a, float) - np.asarray(b, float)) ** 2)))
            if best is None or d < best:
                best, best_j = d, j
        if best_j is not None:
            used.add(best_j)
            out.append((i, best_j, best))
    return out


def frame(spark, vecs, blocks=None, start=0):
    rows = [(start + i, i, [float(x) for x in v], None if blocks is None else blocks[i])
            for i, v in enumerate(vecs)]
    return spark.createDataFrame(rows, "vec_id long, ordinal long, encoded_vector array<float>, blk int")


@pytest.mark.parametrize("scale", [1e-15, 1.0, 1e18])
def test_nearest_rows_are_exact_at_any_scale(scale):
    from rowfuse.operators.nearest import nearest

    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(600, 5)) * scale, rng.normal(size=(4500, 5)) * scale
    b[100:400] = b[7]  # copies tie
    holder, place = rng.integers(0, 900, len(b)), np.arange(len(a))
    for free in (np.ones((len(a), len(b)), bool), holder > place[:, None]):
        counts, at, dist = nearest(a, b, 6, *(() if free.all() else (holder, place)))
        assert (counts == 6).all()
        for i in range(0, len(a), 23):
            want = np.where(free[i], np.sqrt(((b - a[i]) ** 2).sum(1)), np.inf)
            assert at[6 * i : 6 * i + 6].tolist() == np.lexsort((np.arange(len(b)), want))[:6].tolist()
            assert dist[6 * i : 6 * i + 6] == pytest.approx(np.sort(want)[:6])


def brute_rank(left, right, pairs):
    """Position of each chosen right row in its left row's full (distance, j) order."""
    out = {}
    for i, j, _ in pairs:
        a = np.asarray(left[i], float)
        d = [float(np.sqrt(np.sum((a - np.asarray(b, float)) ** 2))) for b in right]
        out[i] = (1 + sum(1 for jj in range(len(right)) if (d[jj], jj) < (d[j], j)), min(d))
    return out


def test_wanted_rows_cost_no_further_comparisons(monkeypatch):
    """All left rows want the same right rows first, as when both sides lie far apart."""
    import rowfuse.operators.nearest as module

    rng = np.random.default_rng(12)
    left, right = rng.normal(size=(200, 4)) + 90.0, np.repeat(rng.normal(size=(120, 4)), 2, axis=0)
    measured, distances = [], module.distances
    monkeypatch.setattr(module, "distances", lambda a, b: measured.append(len(a)) or distances(a, b))
    picks, lengths = module.serve_in_order(left, right, batch=64)
    want = brute_greedy(left, right)
    assert picks.tolist() == [j for _, j, _ in want]
    assert lengths == pytest.approx([d for *_, d in want])
    assert sum(measured) < 30 * len(left)


def test_long_lists_equal_brute_force_and_measure_few_pairs(monkeypatch):
    import rowfuse.operators.nearest as module

    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(40, 8)), np.repeat(rng.normal(size=(10_000, 8)), 2, axis=0)
    holder, place, k, pairs = rng.integers(0, 80, len(b)), np.arange(40), 500, []
    measured = module.measured
    monkeypatch.setattr(module, "measured", lambda *args: pairs.append(len(args[2])) or measured(*args))
    counts, found, _ = nearest(a, b, k, holder, place)
    for i, row in enumerate(np.split(found, np.cumsum(counts)[:-1])):
        distance = np.sqrt(((b - a[i]) ** 2).sum(axis=1))
        distance[holder <= i] = np.inf
        assert row.tolist() == np.argsort(distance, kind="stable")[:k].tolist()
    assert sum(pairs) < 2 * k * len(a)
    assert len(nearest(np.empty((0, 0)), b, k)[0]) == 0
