"""Vector outlines: patch polygons and ring simplification.

Patch outlines are traced within bounded tiles in Arrow batches and joined
across tile borders; rings are simplified one at a time with a vectorised
Douglas-Peucker helper.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovewatch.grid import DEFAULT_GRID, GridSpec
from grovewatch.operators.patches import cell_id, solve_label_graph
from grovewatch.session import cut_lineage

# Functions of this module run inside Arrow batches on the executors; they
# are shipped by value so executors need only NumPy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# --- Douglas-Peucker --------------------------------------------------------


def douglas_peucker(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Keep-mask of a polyline simplified with the Douglas-Peucker rule."""
    n = len(points)
    keep = np.zeros(n, dtype=bool)
    if n == 0:
        return keep
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        a, b = points[i], points[j]
        seg = points[i + 1 : j]
        d = b - a
        # Distance to the segment: a point beyond an end is measured to that end.
        along = np.clip((seg - a) @ d / max(d @ d, np.finfo(float).tiny), 0, 1)
        dist = np.hypot(*(seg - a - along[:, None] * d).T)
        k = int(np.argmax(dist))
        if dist[k] > tolerance:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    return keep


def ring_simplifier(tolerance: float):
    """Arrow-batch function simplifying a Series of rings."""

    def simplify_batch(rings: pd.Series) -> pd.Series:
        return rings.apply(lambda r: simplify_ring(r, tolerance))

    return simplify_batch


def _near_edges(a: np.ndarray, b: np.ndarray, most: int = 16):
    """Pairs (i, j), i < j, of edges whose bounding boxes may meet, in batches.

    Edges are listed in the cells of a grid, and those that share a cell form
    pairs. The few edges over more than ``most`` cells are paired with all others.
    """
    n = len(a)
    low, high = np.minimum(a, b), np.maximum(a, b)
    origin, side = low.min(axis=0), max(np.median((high - low).max(axis=1)), (high.max(axis=0) - low.min(axis=0)).max() / 2**20, np.finfo(float).tiny)
    first, last = ((low - origin) // side).astype(np.int64), ((high - origin) // side).astype(np.int64)
    wide, tall = (last - first + 1).T
    long = wide * tall > most
    for i in np.flatnonzero(long):
        others = np.flatnonzero(~long | (np.arange(n) > i))
        yield np.minimum(i, others), np.maximum(i, others)
    own = np.flatnonzero(~long)
    times = (wide * tall)[own]
    edge = np.repeat(own, times)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    cell = (first[edge, 0] + nth % wide[edge]) * 2**32 + first[edge, 1] + nth // wide[edge]
    order = np.lexsort((edge, cell))
    edge, cell = edge[order], cell[order]
    step, at = 1, np.arange(len(cell))
    # Each entry of a cell meets the next one, then the one after, until no cell has so many.
    while len(at := at[at + step < len(cell)]) and len(at := at[cell[at] == cell[at + step]]):
        yield edge[at], edge[at + step]
        step += 1


def _segments_cross(p: np.ndarray) -> bool:
    """True when a closed ring (first == last) has two non-adjacent edges that meet."""
    a, b = p[:-1], p[1:]
    side = lambda o, u, v: (u[:, 0] - o[:, 0]) * (v[:, 1] - o[:, 1]) - (u[:, 1] - o[:, 1]) * (v[:, 0] - o[:, 0])
    for i, j in _near_edges(a, b):
        # An edge never crosses its neighbours.
        i, j = i[j > i + 1], j[j > i + 1]
        if np.any((side(a[i], b[i], a[j]) * side(a[i], b[i], b[j]) < 0) & (side(a[j], b[j], a[i]) * side(a[j], b[j], b[i]) < 0)):
            return True
    return False


def simplify_ring(ring, tolerance: float = 0.001):
    """Closed ring simplified from and to its first vertex, or the closed input.

    The input is kept when the result has fewer than 4 points including
    closure or crosses itself.
    """
    pts = np.asarray([[float(v[0]), float(v[1])] for v in ring], dtype=float)
    if len(pts) == 0:
        return []
    if not np.array_equal(pts[0], pts[-1]):
        pts = np.vstack([pts, pts[:1]])
    keep = douglas_peucker(pts, tolerance)
    out = pts[keep]
    if len(out) < 4 or _segments_cross(out):
        out = pts
    return out.tolist()


# --- patch outlines -----------------------------------------------------------

# Sides of a cell run clockwise with the cell on their right: the neighbour across each side, and where the side starts.
SIDES = (((0, -1), (0, 0)), ((1, 0), (1, 0)), ((0, 1), (1, 1)), ((-1, 0), (0, 1)))
STEPS = ((1, 0), (0, 1), (-1, 0), (0, -1))

CHAIN = (
    "patch_id bigint, chain bigint, ax int, ay int, side int, forked boolean, bx int, by int, last_side int, "
    "closed boolean, n_edges bigint, xs array<int>, ys array<int>"
)


def boundary_edges(labelled: DataFrame) -> DataFrame:
    """Sides of patch cells without a cell of the patch behind them: ``patch_id, edge, ax, ay, side``, from corner (ax, ay)."""
    sides = F.array(*[F.struct(F.lit(k).alias("side"), *[F.lit(v).alias(n) for n, v in zip(("dx", "dy", "cx", "cy"), (*d, *c))]) for k, (d, c) in enumerate(SIDES)])
    probes = labelled.select("patch_id", "x", "y", F.explode(sides).alias("s")).select(
        "patch_id",
        (F.col("x") + F.col("s.dx")).alias("x"),
        (F.col("y") + F.col("s.dy")).alias("y"),
        (cell_id(F.col("x"), F.col("y")) * 4 + F.col("s.side")).alias("edge"),
        (F.col("x") + F.col("s.cx")).cast("int").alias("ax"),
        (F.col("y") + F.col("s.cy")).cast("int").alias("ay"),
        "s.side",
    )
    return probes.join(labelled.select("patch_id", "x", "y"), ["patch_id", "x", "y"], "left_anti").drop("x", "y")


def trace_chains(edges: pd.DataFrame) -> pd.DataFrame:
    """Join the edges of one patch and tile end to end; a chain ends where the outline leaves the tile.

    Where two cells meet only at a corner the outline turns left, so that
    cells around them which touch only there stay apart.
    """
    side, ids = edges["side"].tolist(), edges["edge"].tolist()
    start = list(zip(edges["ax"].tolist(), edges["ay"].tolist()))
    leaving: dict[tuple[int, int], list[int]] = {}
    for i, corner in enumerate(start):
        leaving.setdefault(corner, []).append(i)

    def end(i):
        return start[i][0] + STEPS[side[i]][0], start[i][1] + STEPS[side[i]][1]

    after = []
    for i in range(len(ids)):
        options = leaving.get(end(i), [])
        after.append(next((j for j in options if len(options) == 1 or side[j] == (side[i] + 3) % 4), None))
    entered = {j for j in after if j is not None}
    rows, done = [], set()
    for i in [k for k in range(len(ids)) if k not in entered] + list(range(len(ids))):
        if i in done:
            continue
        corners, last, n, j = [], None, 0, i
        while j is not None and j not in done:
            done.add(j)
            if last is None or side[j] != side[last]:
                corners.append(start[j])
            last, n, j = j, n + 1, after[j]
        xs, ys = map(list, zip(*corners))
        rows.append((edges["patch_id"].iloc[0], ids[i], *start[i], side[i], len(leaving[start[i]]) > 1, *end(last), side[last], j is not None, n, xs, ys))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in CHAIN.split(", ")])


def _ring_area(r) -> float:
    a = np.asarray(r, dtype=float)
    x, y = a[:, 0], a[:, 1]
    return 0.5 * float(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1)))


def _drop_collinear(r):
    out = []
    n = len(r)
    for i in range(n):
        p, c, q = r[i - 1], r[i], r[(i + 1) % n]
        if (c[0] - p[0]) * (q[1] - c[1]) - (c[1] - p[1]) * (q[0] - c[0]) != 0:
            out.append(c)
    return out or r


def ring_joiner(grid: GridSpec, tolerance: float):
    """Function that joins the chains of one ring into a simplified outline in lon/lat."""
    lon0, lat0, step = float(grid.lon0), float(grid.lat0), float(grid.step)

    def join(chains: pd.DataFrame) -> pd.DataFrame:
        rows = {r.chain: r for r in chains.itertuples()}
        ring, at = [], min(rows)
        for _ in range(len(rows)):
            ring += zip(rows[at].xs, rows[at].ys)
            at = rows[at].next if len(rows) > 1 else at
        ring = _drop_collinear([(int(x), int(y)) for x, y in ring])
        outline = [[lon0 + step * x, lat0 - step * y] for x, y in ring]
        simple = simplify_ring(outline, tolerance)[:-1]
        return pd.DataFrame(
            {
                "patch_id": [chains["patch_id"].iloc[0]],
                "area": [_ring_area(ring)],
                "n_edges": [int(chains["n_edges"].sum())],
                "ring": [simple if len(simple) >= 3 else outline],
            }
        )

    return join


def patch_outlines(
    labelled: DataFrame, grid: GridSpec = DEFAULT_GRID, tolerance: float = 0.001, tile: int = 256
) -> DataFrame:
    """One row per patch of ``x, y, patch_id`` cells: counts, holes, edges, outline.

    Boundary edges are joined into chains within tiles, and chains across
    tiles into rings by the label graph that also joins patches. No group
    holds more than a tile's edges or one ring's corners. Rings around
    enclosed 4-connected groups of other cells run the other way: the holes.
    """
    edges = boundary_edges(labelled).withColumns({"tx": F.floor(F.col("ax") / tile), "ty": F.floor(F.col("ay") / tile)})
    chains = cut_lineage(edges.groupBy("patch_id", "tx", "ty").applyInPandas(trace_chains, CHAIN))
    ends = chains.where("not closed").select("patch_id", F.col("chain").alias("a"), F.col("bx").alias("ax"), F.col("by").alias("ay"), "last_side")
    begins = chains.where("not closed").select("patch_id", F.col("chain").alias("b"), "ax", "ay", "side", "forked")
    follows = ends.join(begins, ["patch_id", "ax", "ay"]).where(~F.col("forked") | (F.col("side") == (F.col("last_side") + 3) % 4)).select("a", "b")
    follows = cut_lineage(follows)
    rings = solve_label_graph(follows).select(F.col("node").alias("chain"), "comp")
    whole = chains.join(rings, "chain", "left").join(follows.select(F.col("a").alias("chain"), F.col("b").alias("next")), "chain", "left")
    whole = whole.select("patch_id", F.coalesce("comp", "chain").alias("ring_id"), "chain", F.coalesce("next", "chain").alias("next"), "n_edges", "xs", "ys")
    joined = whole.groupBy("patch_id", "ring_id").applyInPandas(ring_joiner(grid, tolerance), "patch_id bigint, area double, n_edges bigint, ring array<array<double>>")
    largest_first = F.array_sort(F.collect_list(F.struct((-F.abs("area")).alias("order"), "ring")))
    outlines = joined.groupBy("patch_id").agg(
        F.count_if(F.col("area") < 0).cast("int").alias("n_holes"),
        F.sum("n_edges").alias("boundary_edges"),
        F.transform(largest_first, lambda r: r["ring"]).alias("geometry"),
    )
    counts = labelled.groupBy("patch_id").agg(F.count(F.lit(1)).alias("n_cells"))
    return counts.join(outlines, "patch_id").select("patch_id", "n_cells", "n_holes", "boundary_edges", "geometry")
