"""Connected patches of grid cells (4- or 8-connected), distributed.

1. Cells are grouped into square tiles; each tile is labelled on its own in
   an Arrow batch with NumPy (label propagation with pointer jumping). A
   tile holds at most ``tile * tile`` cells, so no task ever receives more
   than one bounded tile.
2. Only patches touching a tile border can continue into a neighbouring
   tile. Border cells are joined to the border cells of adjacent tiles,
   which yields a small graph whose nodes are tile-local labels.
3. That graph is solved with iterative min-label propagation plus pointer
   jumping, as DataFrame joins. Each round's result is checkpointed to the
   shared checkpoint folder, so the loop survives executor loss and its
   lineage stays short. The loop runs until nothing changes.

Labels are the id of one member cell (``x << 32 | y``), so they are unique
across the whole grid.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovewatch.session import cut_lineage

# Functions of this module run inside Arrow batches on the executors; they
# are shipped by value so executors need only NumPy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OFFSETS_8 = ((1, 0), (0, 1), (1, 1), (1, -1))
OFFSETS_4 = ((1, 0), (0, 1))


def _all_offsets(connectivity: int):
    half = OFFSETS_8 if connectivity == 8 else OFFSETS_4
    return [*half, *[(-dx, -dy) for dx, dy in half]]


def cell_id(x, y):
    """Unique 64-bit id of a cell (Column or NumPy arrays)."""
    if isinstance(x, np.ndarray):
        return (x.astype(np.int64) << 32) | (y.astype(np.int64) & 0xFFFFFFFF)
    return F.shiftleft(x.cast("bigint"), 32).bitwiseOR(y.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))


def label_components(xs: np.ndarray, ys: np.ndarray, connectivity: int = 8) -> np.ndarray:
    """Component root index of every cell of one bounded set (NumPy)."""
    n = len(xs)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    x0, y0 = xs.min(), ys.min()
    w = int(xs.max() - x0) + 3
    h = int(ys.max() - y0) + 3
    lx = (xs - x0 + 1).astype(np.int64)
    ly = (ys - y0 + 1).astype(np.int64)
    grid = np.full(w * h, -1, dtype=np.int64)
    grid[ly * w + lx] = np.arange(n)
    a_list, b_list = [], []
    for dx, dy in OFFSETS_8 if connectivity == 8 else OFFSETS_4:
        nb = grid[(ly + dy) * w + (lx + dx)]
        ok = nb >= 0
        a_list.append(np.nonzero(ok)[0])
        b_list.append(nb[ok])
    a = np.concatenate(a_list)
    b = np.concatenate(b_list)
    parent = np.arange(n)
    while True:
        pa, pb = parent[a], parent[b]
        if np.array_equal(pa, pb):
            break
        m = np.minimum(pa, pb)
        np.minimum.at(parent, pa, m)
        np.minimum.at(parent, pb, m)
        while True:
            nxt = parent[parent]
            if np.array_equal(nxt, parent):
                break
            parent = nxt
    return parent


def _tile_labeller(connectivity: int):
    def label_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        xs = pdf["x"].to_numpy(dtype=np.int64)
        ys = pdf["y"].to_numpy(dtype=np.int64)
        root = label_components(xs, ys, connectivity)
        ids = cell_id(xs, ys)
        return pd.DataFrame({"x": xs.astype(np.int32), "y": ys.astype(np.int32), "local": ids[root]})

    return label_tile


def solve_label_graph(edges: DataFrame) -> DataFrame:
    """``node -> comp`` (smallest node of its component) for an undirected graph."""
    und = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    ).distinct()
    nodes = und.select(F.col("u").alias("node")).distinct()
    lab = nodes.select("node", F.col("node").alias("comp"))
    lab = cut_lineage(lab)
    while True:
        # Each node takes the smallest label among itself and its neighbours.
        nb = und.join(lab.withColumnRenamed("node", "v").withColumnRenamed("comp", "vc"), "v")
        step = (
            nb.groupBy(F.col("u").alias("node"))
            .agg(F.min("vc").alias("nc"))
            .join(lab, "node")
            .select("node", F.least("nc", "comp").alias("comp"))
        )
        # Pointer jumping: follow the label's own label.
        jumped = (
            step.alias("s")
            .join(step.alias("t"), F.col("s.comp") == F.col("t.node"), "left")
            .select(F.col("s.node").alias("node"), F.coalesce(F.col("t.comp"), F.col("s.comp")).alias("comp"))
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(lab.withColumnRenamed("comp", "old"), "node").where(
            F.col("comp") != F.col("old")
        ).limit(1).count()
        lab = jumped
        if changed == 0:
            return lab


def label_patches(cells: DataFrame, connectivity: int = 8, tile: int = 256) -> DataFrame:
    """``x, y, patch_id`` for distinct cells ``(x, y)``; patches are connected groups."""
    if connectivity not in (4, 8):
        raise ValueError("connectivity must be 4 or 8")
    c = cells.select(F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y")).distinct()
    c = c.withColumn("tx", F.floor(F.col("x") / tile)).withColumn("ty", F.floor(F.col("y") / tile))
    local = c.groupBy("tx", "ty").applyInPandas(
        _tile_labeller(connectivity), "x int, y int, local bigint"
    )
    local = cut_lineage(local)
    # Border cells and their neighbours in other tiles.
    border = local.where(
        (F.pmod("x", F.lit(tile)).isin(0, tile - 1)) | (F.pmod("y", F.lit(tile)).isin(0, tile - 1))
    )
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _all_offsets(connectivity)])
    probes = border.select(
        "local", "x", "y", F.explode(offs).alias("o")
    ).select(
        F.col("local").alias("a"),
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        F.floor(F.col("x") / tile).alias("_tx"),
        F.floor(F.col("y") / tile).alias("_ty"),
    )
    probes = probes.where(
        (F.floor(F.col("x") / tile) != F.col("_tx")) | (F.floor(F.col("y") / tile) != F.col("_ty"))
    )
    edges = probes.join(border.select("x", "y", F.col("local").alias("b")), ["x", "y"]).where(
        F.col("a") != F.col("b")
    ).select("a", "b").distinct()
    comps = solve_label_graph(edges)
    out = local.join(comps.withColumnRenamed("node", "local"), "local", "left")
    return out.select("x", "y", F.coalesce("comp", "local").alias("patch_id"))


def patch_sizes(labelled: DataFrame) -> DataFrame:
    """Add ``patch_size`` (cells per patch) to ``x, y, patch_id`` rows."""
    sizes = labelled.groupBy("patch_id").agg(F.count(F.lit(1)).alias("patch_size"))
    return labelled.join(sizes, "patch_id")


def sieve(cells: DataFrame, min_cells: int, connectivity: int = 8, tile: int = 256) -> DataFrame:
    """``x, y, patch_id, patch_size, kept`` for every input cell."""
    lab = patch_sizes(label_patches(cells, connectivity, tile))
    return lab.withColumn("kept", F.col("patch_size") >= min_cells)
