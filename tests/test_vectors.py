"""Ring simplification and patch outlines: invariants and brute-force counts."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from grovewatch.grid import GridSpec
from grovewatch.operators import vector


def _dist_to_segment(p, a, b):
    d = b - a
    n = float(np.dot(d, d))
    if n == 0:
        return float(np.hypot(*(p - a)))
    t = min(1.0, max(0.0, float(np.dot(p - a, d)) / n))
    return float(np.hypot(*(p - (a + t * d))))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50)), min_size=2, max_size=30), st.integers(0, 5))
def test_douglas_peucker_keeps_ends_and_stays_within_tolerance(pts, tol):
    p = np.asarray(pts, dtype=float)
    keep = vector.douglas_peucker(p, float(tol))
    assert keep[0] and keep[-1]
    idx = np.nonzero(keep)[0]
    for a, b in zip(idx[:-1], idx[1:]):
        for k in range(a + 1, b):
            # Every dropped point lies within the tolerance of the segment between its kept neighbours.
            assert _dist_to_segment(p[k], p[a], p[b]) <= tol + 1e-9


def test_a_spike_beyond_the_end_of_a_segment_stays():
    spike = np.array([[0.0, 0.0], [1.5, 0.0], [1.0, 0.0]])
    assert vector.douglas_peucker(spike, 0.001).all()


def test_simplify_keeps_a_ring_that_would_collapse():
    tiny = [[26.0, 39.0], [26.0002, 39.0], [26.0001, 39.0002]]
    out = vector.simplify_ring(tiny, 0.001)
    assert out == [[26.0, 39.0], [26.0002, 39.0], [26.0001, 39.0002], [26.0, 39.0]]


def test_simplify_drops_collinear_detail():
    ring = [[0.0, 0.0], [0.5, 0.0001], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]
    out = vector.simplify_ring(ring, 0.001)
    assert out == [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]


def _ring_area(r):
    a = np.asarray(r, dtype=float)
    x, y = a[:, 0], a[:, 1]
    return 0.5 * abs(float(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))))


def _holes(members):
    """Enclosed 4-connected groups of other cells, by flood fill."""
    x1, y1 = max(x for x, _ in members) + 1, max(y for _, y in members) + 1
    x0, y0 = min(x for x, _ in members) - 1, min(y for _, y in members) - 1
    free = {(x, y) for x in range(x0, x1 + 1) for y in range(y0, y1 + 1)} - members
    groups = 0
    while free:
        stack = [free.pop()]
        while stack:
            x, y = stack.pop()
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & free
            free -= near
            stack += near
        groups += 1
    return groups - 1


def test_patch_outlines_across_tiles(spark):
    # A square with a hole, an L, a large square whose holes lie on tile borders, touch at a corner or open to the outside only there.
    shapes = {
        1: {(x, y) for x in range(6) for y in range(6)} - {(2, 3)},
        2: {(20, y) for y in range(4)} | {(21, 3), (22, 3)},
        3: {(x, y) for x in range(100, 122) for y in range(-9, 14)} - {(103, 0), (104, 0), (104, -1), (110, 5), (111, 6), (101, 12), (100, 13), (115, 3), (116, 3), (115, 4), (116, 4)},
        4: {(50, 50)},
    }
    rows = [(p, x, y) for p, cells in shapes.items() for x, y in cells]
    cells = spark.createDataFrame(rows, "patch_id long, x int, y int")
    grid = GridSpec(lon0=0.0, lat0=0.0, step=1.0)
    for tile in (4, 256):
        out = {r["patch_id"]: r for r in vector.patch_outlines(cells, grid, 0.0, tile).collect()}
        for p, members in shapes.items():
            r = out[p]
            sides = sum((x + dx, y + dy) not in members for x, y in members for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1)))
            areas = [_ring_area(ring) for ring in r["geometry"]]
            assert (r["n_cells"], r["boundary_edges"], r["n_holes"]) == (len(members), sides, _holes(members))
            assert len(areas) == 1 + r["n_holes"] and areas[0] - sum(areas[1:]) == len(members)
