"""Per-pixel raster jobs: cloud and shadow masking, composites and masks.

Everything is keyed by grid cell ``(x, y)`` and, before compositing, by
``scene_id``. The only pixel-scale shuffles are the de-duplication of
repeated deliveries and the per-cell reductions; both hash on keys with a
huge number of distinct values, so no single cell or scene becomes a hot
partition even when one tile holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovewatch.functions.spectral import INDEX_FUNCTIONS
from grovewatch.grid import DEFAULT_GRID, GridSpec
from grovewatch.operators import imagery, patches
from grovewatch.sources.tables import BANDS


def season_pixels(
    pixels: DataFrame,
    scenes: DataFrame,
    start: str,
    end: str,
    max_cloud: float,
    columns: Sequence[str],
    product: str = "L2A",
) -> DataFrame:
    """De-duplicated pixel rows of ``product`` scenes in ``[start, end)`` under a cloud limit."""
    sel = imagery.select_scenes(scenes, product, start, end, max_cloud)
    rows = imagery.pixel_rows(pixels, sel, columns, start, end)
    return rows.dropDuplicates(["scene_id", "x", "y"])


def index_median(rows: DataFrame, indices: Sequence[str] = ("NDVI",)) -> DataFrame:
    """Per cell, the median of each index over its non-null values."""
    with_idx = rows.select("x", "y", *[INDEX_FUNCTIONS[i](1.0).alias(i.lower()) for i in indices])
    return with_idx.groupBy("x", "y").agg(*[F.median(i.lower()).alias(i.lower()) for i in indices])


def binary_mask(
    values: DataFrame, value_col: str, threshold: float, min_cells: int, strict: bool = False,
    tile: int = 256,
) -> DataFrame:
    """0/1 mask of ``value >= threshold`` with small 8-connected patches of 1s set to NULL.

    Rows whose value is NULL are left out. Zeros are never removed.
    """
    v = values.where(F.col(value_col).isNotNull())
    on = (F.col(value_col) > threshold) if strict else (F.col(value_col) >= threshold)
    v = v.withColumn("_on", on)
    sieved = patches.sieve(v.where("_on").select("x", "y"), min_cells, 8, tile)
    out = v.join(sieved.select("x", "y", "kept", "patch_id"), ["x", "y"], "left")
    mask = F.when(~F.col("_on"), F.lit(0)).when(F.col("kept"), F.lit(1)).cast("tinyint")
    return out.withColumn("mask", mask).drop("_on", "kept")


def cloud_prob_join(
    pixels: DataFrame,
    scenes: DataFrame,
    cloud_prob: DataFrame,
    columns: Sequence[str],
    start: str | None = None,
    end: str | None = None,
    tasks: int | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Pixels of L2A scenes (cloud <= 60) with their cloud probability; others drop out.

    ``tasks`` share the rows. Without it they are joined where they lie, if both
    tables are stored in buckets. ``cells`` restricts both tables before they are joined.
    """
    sel = imagery.select_scenes(scenes, "L2A", start, end, max_cloud=60, cloud_inclusive=True)
    px = imagery.pixel_rows(pixels, sel, ["date", *columns], start, end, tasks)
    cp = between(cloud_prob, start, end).select("scene_id", "x", "y", "probability")
    px, cp = within(px, cells), within(cp, cells)
    return _without_copies(px, tasks).join(_without_copies(cp, tasks), ["scene_id", "x", "y"])


def _without_copies(rows: DataFrame, tasks: int | None) -> DataFrame:
    """One row for each scene and cell, dealt to ``tasks`` tasks if given."""
    keys = ["scene_id", "x", "y"]
    return rows.dropDuplicates(keys) if tasks is None else imagery.sorted_without_copies(rows, keys, tasks)


def within(rows: DataFrame, cells: DataFrame | None) -> DataFrame:
    """Rows of the given cells ``(x, y)``, or all without any given."""
    return rows if cells is None else rows.join(cells, ["x", "y"], "left_semi")


def between(rows: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows with ``start <= date < end``; either end may be open."""
    if start is not None:
        rows = rows.where(F.col("date") >= F.to_date(F.lit(start)))
    return rows if end is None else rows.where(F.col("date") < F.to_date(F.lit(end)))


def _shaded(x: np.ndarray, y: np.ndarray, cloud_x: np.ndarray, cloud_y: np.ndarray, d: int, sa: float, ca: float) -> np.ndarray:
    """Which of the dark cells (x, y) of one scene and tile the shadow of some cloud cell covers."""
    steps = np.arange(d + 1)
    away = lambda v: (np.sign(v) * np.floor(np.abs(v) + 0.5)).astype(int)
    dx, dy = -away(steps * sa), away(steps * ca)
    x0, y0 = x.min(), y.min()
    covered = np.zeros((x.max() - x0 + 1, y.max() - y0 + 1), bool)
    w, h = covered.shape
    # The part of the tile with dark cells, and a margin as wide as the shadow is long.
    m = int(max(np.abs(dx).max(), np.abs(dy).max()))
    cloudy = np.zeros((w + 2 * m, h + 2 * m), bool)
    cx, cy = cloud_x - x0 + m, cloud_y - y0 + m
    near = (cx >= 0) & (cy >= 0) & (cx < w + 2 * m) & (cy < h + 2 * m)
    cloudy[cx[near], cy[near]] = True
    for i, j in set(zip(dx.tolist(), dy.tolist())):
        covered |= cloudy[m - i : m - i + w, m - j : m - j + h]
    return covered[x - x0, y - y0]


def _shade(dark: pd.DataFrame, clouds: pd.DataFrame) -> pd.DataFrame:
    """Shaded dark cells of a tile in a few scenes."""
    cells, parts = clouds.groupby("scene_id").indices, []
    cx, cy, d, sa, ca = (clouds[c].to_numpy() for c in ("x", "y", "d", "sa", "ca"))
    x, y = dark["x"].to_numpy(), dark["y"].to_numpy()
    for scene, own in dark.groupby("scene_id").indices.items():
        at = cells.get(scene)
        if at is not None:
            parts.append(own[_shaded(x[own], y[own], cx[at], cy[at], int(d[at[0]]), sa[at[0]], ca[at[0]])])
    return dark[["scene_id", "x", "y"]].iloc[np.concatenate(parts) if parts else []]


def shadow_cells(
    scenes: DataFrame,
    cloud_prob: DataFrame,
    pixels: DataFrame,
    cloud_threshold: int = 50,
    dark_b8: int = 2000,
    cloud_height: float = 200.0,
    tile: int = 256,
    scenes_per_group: int = 16,
    tasks: int | None = None,
) -> DataFrame:
    """``scene_id, x, y`` of dark cells down-sun of a cloud within the shadow length.

    The projected length is ``d = round(h * tan(zenith))`` steps with 3.14159
    for pi. A cloud at (x, y) covers ``(x - round(k sin az), y + round(k cos az))``
    for ``k = 0..d``. Each cloud cell goes once to every tile that its shadow
    may cross; inside a tile the shadow is the union of the cloud mask shifted
    by each step. So rows grow with clouds and tiles, not with the length of
    shadows, and no group exceeds one tile of a few scenes. ``tasks`` share the
    groups, by default as many as Spark finds fit.
    """
    s = scenes.where(
        (F.col("product") == "L2A") & F.col("sun_azimuth").isNotNull() & F.col("sun_zenith").isNotNull()
    ).dropDuplicates(["scene_id"])
    geo = s.select(
        "scene_id",
        F.round(F.lit(cloud_height) * F.tan(F.col("sun_zenith") * F.lit(3.14159) / F.lit(180.0))).cast("int").alias("d"),
        F.sin(F.radians("sun_azimuth")).alias("sa"),
        F.cos(F.radians("sun_azimuth")).alias("ca"),
    ).where("d >= 0")
    groups = F.pmod(F.xxhash64("scene_id"), F.lit(max(1, geo.count() // scenes_per_group))).alias("part")
    geo = imagery.bounded_broadcast(geo, imagery.BROADCAST_SCENE_LIMIT)
    clouds = cloud_prob.where(F.col("probability") > cloud_threshold).select("scene_id", "x", "y").join(geo, "scene_id")

    def tiles(at: Column, shift: Column) -> Column:
        ends = F.floor(at / tile).cast("int"), F.floor((at + F.round(shift)) / tile).cast("int")
        return F.sequence(F.least(*ends), F.greatest(*ends))

    spread = clouds.withColumn("tx", F.explode(tiles(F.col("x"), -F.col("d") * F.col("sa"))))
    spread = spread.withColumn("ty", F.explode(tiles(F.col("y"), F.col("d") * F.col("ca"))))
    dark = pixels.where(F.col("b8") < dark_b8).select("scene_id", "x", "y")
    dark = dark.withColumns({"tx": F.floor(F.col("x") / tile).cast("int"), "ty": F.floor(F.col("y") / tile).cast("int")})
    key = ["part", "tx", "ty"]
    dark, spread = dark.select("*", groups), spread.select("*", groups)
    if tasks is not None:
        dark, spread = dark.repartition(tasks, *key), spread.repartition(tasks, *key)
    found = dark.groupBy(*key).cogroup(spread.groupBy(*key)).applyInPandas(_shade, "scene_id string, x int, y int")
    return _without_copies(found, tasks)


def mask_tasks(pixels: DataFrame) -> int:
    """Tasks that mask a stored pixel table with a bounded number of rows each."""
    return imagery.row_tasks(pixels, imagery.MASKED_ROWS_PER_TASK)


def preprocess(
    pixels: DataFrame,
    scenes: DataFrame,
    cloud_prob: DataFrame,
    clear_below: int = 40,
    bands: Sequence[str] = BANDS,
    start: str | None = None,
    end: str | None = None,
    tasks: int | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Cloud- and shadow-masked L2A pixels dated in ``[start, end)``: bands NULL where not clear.

    Give ``tasks``, for example ``mask_tasks`` of the stored pixels, to bound what a
    task holds; leave it out for tables stored in buckets, which then stay where they lie.
    With ``cells`` only these are masked; clouds elsewhere still cast shadows on them.
    """
    joined = cloud_prob_join(pixels, scenes, cloud_prob, list(bands), start, end, tasks, cells)
    # Only scenes that stay need their shadows.
    sel = imagery.select_scenes(scenes, "L2A", start, end, max_cloud=60, cloud_inclusive=True)
    dark = within(imagery.pixel_rows(pixels, sel, ["b8"], start, end, tasks), cells)
    sh = shadow_cells(sel, between(cloud_prob, start, end), dark, tasks=tasks).withColumn("_sh", F.lit(True))
    out = joined.join(sh, ["scene_id", "x", "y"], "left")
    shadow = F.coalesce(F.col("_sh"), F.lit(False))
    clear = (F.col("probability") < clear_below) & ~shadow
    return out.select(
        "scene_id",
        "date",
        "x",
        "y",
        *[F.when(clear, F.col(b)).alias(b) for b in bands],
        "probability",
        shadow.alias("shadow"),
        clear.alias("clear"),
    )


def scene_cover_counts(cells: DataFrame, scenes: DataFrame, grid: GridSpec = DEFAULT_GRID, tile: int = 256) -> DataFrame:
    """``cells`` with ``n_scenes``: how many scenes' footprints contain the centre of the cell ``(x, y)``.

    Footprints are cut at tile borders. A tile that a footprint covers whole
    adds to one count for all its cells; only in the others is a cell tested
    against the parts of footprints there. Rows grow with tiles and given cells,
    never with the area of footprints. Scenes with the same footprint are
    counted first, so their number hardly matters.
    """
    rects = imagery.footprint_cells(scenes, grid).groupBy("x0", "x1", "y0", "y1").agg(F.count(F.lit(1)).alias("n"))
    rects = rects.where("x0 <= x1 and y0 <= y1")
    spread = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / tile).cast("int"), F.floor(F.col(high) / tile).cast("int")))
    parts = rects.withColumn("tx", spread("x0", "x1")).withColumn("ty", spread("y0", "y1"))
    left, top = F.col("tx") * tile, F.col("ty") * tile
    parts = parts.groupBy(
        "tx", "ty", F.greatest("x0", left).alias("x0"), F.least("x1", left + tile - 1).alias("x1"),
        F.greatest("y0", top).alias("y0"), F.least("y1", top + tile - 1).alias("y1"),
    ).agg(F.sum("n").alias("n"))
    whole = (F.col("x1") - F.col("x0") == tile - 1) & (F.col("y1") - F.col("y0") == tile - 1)
    tiles = parts.groupBy("tx", "ty").agg(
        F.sum(F.when(whole, F.col("n")).otherwise(0)).alias("whole"),
        F.collect_list(F.when(~whole, F.struct("x0", "x1", "y0", "y1", "n"))).alias("pieces"),
    )
    inside = F.filter("pieces", lambda r: F.col("x").between(r["x0"], r["x1"]) & F.col("y").between(r["y0"], r["y1"]))
    count = F.aggregate(inside, F.coalesce("whole", F.lit(0)).cast("bigint"), lambda a, r: a + r["n"])
    placed = cells.withColumns({"tx": F.floor(F.col("x") / tile).cast("int"), "ty": F.floor(F.col("y") / tile).cast("int")})
    return placed.join(tiles, ["tx", "ty"], "left").withColumn("n_scenes", F.coalesce(count, F.lit(0))).drop("tx", "ty", "whole", "pieces")
