"""Scene selection and pixel-to-zone reductions.

The pixel table is by far the largest input, so every job here prunes it to
the columns it needs, filters scenes before touching pixels (the date filter
is repeated on ``pixels`` so it reaches the Parquet scan), and performs at
most one pixel-scale shuffle: repeated rows are dropped on the keys of the
following aggregation, after the join to zone cells, so both share one
exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grovewatch.functions.spectral import INDEX_FUNCTIONS
from grovewatch.grid import DEFAULT_GRID, GridSpec
from grovewatch.operators.geometry import bbox_overlap_pairs
from grovewatch.operators.quantiles import exact_median

PRODUCTS = ("L2A", "L1C")
# Largest scene list sent to every executor with the pixel scan (ids are
# short strings, so this stays in the tens of megabytes); longer lists are
# joined by shuffle instead.
BROADCAST_SCENE_LIMIT = 500_000
# The same for zone cells, of three numbers each.
BROADCAST_CELL_LIMIT = 500_000
# Rows that one task holds while it drops copies: some hundred bytes each.
ROWS_PER_TASK = 500_000
# The same for masking, which holds cloud probabilities and shadows beside all bands.
MASKED_ROWS_PER_TASK = 250_000
REDUCERS = ("mean", "median", "max")


def check_product(product: str) -> str:
    if product not in PRODUCTS:
        raise ValueError(f"unknown product {product!r}; expected one of {PRODUCTS}")
    return product


def select_scenes(
    scenes: DataFrame,
    product: str | None = "L2A",
    start: str | None = None,
    end: str | None = None,
    max_cloud: float | None = None,
    cloud_inclusive: bool = False,
) -> DataFrame:
    """Distinct scene rows of a product, ``start <= date < end``, cloud below a limit.

    A null cloud percentage never passes a cloud limit. ``cloud_inclusive``
    switches the limit from ``<`` to ``<=``.
    """
    out = scenes
    if product is not None:
        out = out.where(F.col("product") == check_product(product))
    if start is not None:
        out = out.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("date") < F.to_date(F.lit(end)))
    if max_cloud is not None:
        lim = F.lit(float(max_cloud))
        out = out.where(F.col("cloud_pct") <= lim if cloud_inclusive else F.col("cloud_pct") < lim)
    return out.dropDuplicates(["scene_id"])


def scenes_over_zones(scenes: DataFrame, zones: DataFrame) -> DataFrame:
    """``(scene_id, zone_id)`` for scene footprints meeting zone bounding boxes."""
    return bbox_overlap_pairs(scenes, zones, "scene_id", "zone_id")


def pixel_rows(
    pixels: DataFrame,
    scenes: DataFrame,
    columns: Sequence[str],
    start: str | None = None,
    end: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Pixel rows of the selected scenes with only ``columns``.

    ``start``/``end`` repeat the scene date filter on the pixel scan so that
    partition and row-group pruning apply. Up to ``BROADCAST_SCENE_LIMIT`` scene
    ids go to all executors. More are joined by shuffle, where each task sorts its
    share of the pixel rows, so these are dealt to ``tasks`` tasks before: by default
    ``row_tasks`` of ``pixels``, so give it where these are not a stored table.
    """
    cols = list(dict.fromkeys(["scene_id", "x", "y", *columns]))
    px = pixels
    if start is not None:
        px = px.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        px = px.where(F.col("date") < F.to_date(F.lit(end)))
    px, ids = px.select(*cols), scenes.select("scene_id")
    if ids.count() <= BROADCAST_SCENE_LIMIT:
        return px.join(F.broadcast(ids), "scene_id", "left_semi")
    # An inner join, as Spark would move a semi-join before the repartitioning. Both
    # sides are dealt, else the pixel rows would follow the partitions of the ids.
    tasks = tasks or row_tasks(pixels)
    return px.repartition(tasks, "scene_id").join(ids.repartition(tasks, "scene_id").distinct(), "scene_id")


def row_tasks(table: DataFrame, most: int | None = None) -> int:
    """Tasks among which a stored table's rows are at most ``most`` each (``ROWS_PER_TASK`` by default), and one for each core at least."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // (most or ROWS_PER_TASK)))


def without_copies(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """One row for each value of ``keys``.

    Rows are dealt to ``tasks`` tasks first, so what a task holds depends neither
    on the size of the files nor on the session's number of shuffle partitions.
    """
    return rows.repartition(tasks, *keys).dropDuplicates(list(keys))


def sorted_without_copies(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """One row for each value of ``keys``, sorted by them within each of ``tasks`` tasks.

    For wide rows that are joined on ``keys`` next: a task holds them once, in a sort
    that serves the join too. ``dropDuplicates`` keeps them in two hash tables, and
    the join would sort them after that.
    """
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return rows.repartition(tasks, *keys).withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def rows_in_zones(rows: DataFrame, zone_cells: DataFrame, tasks: int, copies: bool = True) -> DataFrame:
    """Every pixel row once for each zone that holds its cell, with ``zone_id``.

    Few cells go to all executors. Many are joined by shuffle, where each task
    sorts its share of the pixel rows, so these are dealt to ``tasks`` tasks
    before the join; copies meet in the same task and need no further shuffle.
    Rows without ``copies`` stay in their tasks where cells go to all executors.
    """
    keys = ["zone_id", "scene_id", "x", "y"]
    if zone_cells.count() <= BROADCAST_CELL_LIMIT:
        found = rows.join(F.broadcast(zone_cells), ["x", "y"])
        return without_copies(found, keys, tasks) if copies else found
    found = rows.repartition(tasks, "x", "y").join(zone_cells, ["x", "y"])
    return found.dropDuplicates(keys) if copies else found


def within_box(pixels: DataFrame, cells: DataFrame) -> DataFrame:
    """Pixel rows in the bounding box of ``cells``, as a filter on x and y that reaches the scan."""
    box = cells.agg(*[f(c) for c in ("x", "y") for f in (F.min, F.max)]).first()
    if box[0] is None:
        return pixels.where(F.lit(False))
    return pixels.where(F.col("x").between(box[0], box[1]) & F.col("y").between(box[2], box[3]))


def scene_keys(scenes: DataFrame) -> DataFrame:
    """The selected scene ids, broadcast when their count is within ``BROADCAST_SCENE_LIMIT``.

    The scene catalogue is tiny next to the pixel table, so counting the
    selection is cheap, and a broadcast semi-join keeps the pixel scan from
    being shuffled by scene before its own aggregation.
    """
    return bounded_broadcast(scenes.select("scene_id"), BROADCAST_SCENE_LIMIT)


def bounded_broadcast(small: DataFrame, limit: int) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``limit`` rows, else unchanged (shuffle join)."""
    return F.broadcast(small) if small.count() <= limit else small


def index_bands(indices: Sequence[str]) -> list[str]:
    needed = {"NDVI": ["b4", "b8"], "NDRE": ["b5", "b8"], "EVI": ["b2", "b4", "b8"],
              "GNDVI": ["b3", "b8"], "MSAVI2": ["b4", "b8"], "GCVI": ["b3", "b8"]}
    out: list[str] = []
    for i in indices:
        out += needed[i.upper()]
    return list(dict.fromkeys(out))


def _reduce(col: str, reducer: str):
    if reducer == "mean":
        return F.avg(col)
    if reducer == "max":
        return F.max(col)
    raise ValueError(f"unknown reducer {reducer!r}; expected one of {REDUCERS}")


def zonal_index_series(
    pixels: DataFrame,
    scenes: DataFrame,
    zone_cells: DataFrame,
    indices: Sequence[str] = ("NDVI", "NDRE", "EVI", "GNDVI", "MSAVI2"),
    reducer: str = "mean",
    scene_zone: DataFrame | None = None,
    start: str | None = None,
    end: str | None = None,
    scale: float = 1.0,
    formulas: Mapping[str, Column] | None = None,
    formula_bands: Sequence[str] = (),
    tasks: int | None = None,
    copies: bool = True,
) -> DataFrame:
    """Per zone, scene and index: the reduction of the index over the zone's cells.

    Returns ``zone_id, scene_id, date, index_name, value``; only groups with
    at least one non-null value appear. Means and maxima of all indices are
    taken in a single aggregation and unpivoted afterwards; medians count their
    way to the middle value where a zone has many cells.
    ``scene_zone`` optionally restricts which scenes count for which zone;
    ``formulas`` adds named expressions over ``formula_bands``. ``tasks`` share the
    joins of pixel rows and the removal of copies; by default ``row_tasks`` of
    ``pixels``, so give it where these are not a stored table. ``copies=False`` is for
    pixels that hold each scene's cells once, as masked ones do.
    """
    if reducer not in REDUCERS:
        raise ValueError(f"unknown reducer {reducer!r}; expected one of {REDUCERS}")
    values = {i.upper(): INDEX_FUNCTIONS[i.upper()](scale) for i in indices} | dict(formulas or {})
    tasks = tasks or row_tasks(pixels)
    px = pixel_rows(pixels, scenes, ["date", *index_bands(indices), *formula_bands], start, end, tasks)
    names = list(values)
    # Repeated pixel rows count once.
    joined = rows_in_zones(px, zone_cells, tasks, copies)
    with_idx = joined.select(
        "zone_id", "scene_id", "date", *[v.alias(n) for n, v in values.items()]
    )
    if reducer == "median":
        # A scene has one date; as a key it comes along.
        cells = with_idx.unpivot(["zone_id", "scene_id", "date"], names, "index_name", "value")
        medians = exact_median(cells, ["zone_id", "scene_id", "date", "index_name"], "value").withColumnRenamed("median", "value")
        return of_pairs(medians, scene_zone)
    agg = with_idx.groupBy("zone_id", "scene_id").agg(
        F.first("date").alias("date"), *[_reduce(n, reducer).alias(n) for n in names]
    )
    long = agg.unpivot(["zone_id", "scene_id", "date"], names, "index_name", "value")
    return of_pairs(long.where(F.col("value").isNotNull()), scene_zone)


def of_pairs(series: DataFrame, scene_zone: DataFrame | None) -> DataFrame:
    """The values whose scene counts for their zone: chosen after the reduction, so pixel rows aren't joined again."""
    if scene_zone is None:
        return series
    return series.join(scene_zone, ["scene_id", "zone_id"], "left_semi").select(series.columns)


def cell_composite(
    rows: DataFrame,
    columns: Sequence[str],
    method: str = "median",
    keys: Sequence[str] = ("x", "y"),
) -> DataFrame:
    """Per-cell reduction over time: median, mean, max or ``percentile_N``.

    Null values are skipped; a cell whose values are all null gets NULL.
    Column names stay unchanged whatever the method.
    """
    if method == "median":
        aggs = [F.median(c).alias(c) for c in columns]
    elif method == "mean":
        aggs = [F.avg(c).alias(c) for c in columns]
    elif method == "max":
        aggs = [F.max(c).alias(c) for c in columns]
    elif method.startswith("percentile_"):
        try:
            p = float(method.split("_", 1)[1])
        except ValueError as exc:
            raise ValueError(f"unknown composite method {method!r}") from exc
        if not 0 <= p <= 100:
            raise ValueError(f"percentile out of range in {method!r}")
        aggs = [F.percentile(F.col(c).cast("double"), F.lit(p / 100.0)).alias(c) for c in columns]
    else:
        raise ValueError(f"unknown composite method {method!r}")
    return rows.groupBy(*keys).agg(*aggs)


def footprint_cells(scenes: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Cell index range of each scene footprint: ``scene_id, x0, x1, y0, y1``.

    A cell belongs to a footprint when its centre lies inside the bbox
    (edges included).
    """
    step = F.lit(grid.step)
    x0 = F.ceil((F.col("lon_min") - F.lit(grid.lon0)) / step - F.lit(0.5)).cast("int")
    x1 = F.floor((F.col("lon_max") - F.lit(grid.lon0)) / step - F.lit(0.5)).cast("int")
    y0 = F.ceil((F.lit(grid.lat0) - F.col("lat_max")) / step - F.lit(0.5)).cast("int")
    y1 = F.floor((F.lit(grid.lat0) - F.col("lat_min")) / step - F.lit(0.5)).cast("int")
    return scenes.select("scene_id", x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1"))
