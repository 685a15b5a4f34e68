"""Zonal time-series jobs: extraction, filling, smoothing and seasons.

Each public function takes ``(spark, data_dir, ...)`` with keyword
parameters defaulting to the production settings, and returns a DataFrame.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovewatch.functions.spectral import INDEX_FUNCTIONS, band_formula
from grovewatch.operators import geometry, imagery, raster, series
from grovewatch.plans import files
from grovewatch.plans.raster import stable_mask
from grovewatch.session import cut_lineage, output_path
from grovewatch.sources.tables import Tables

PRODUCTION_INDICES = ("NDVI", "NDRE", "EVI")
LIBRARY_INDICES = ("NDVI", "NDRE", "EVI", "GNDVI", "MSAVI2")


def store_ndvi_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null NDVI observations of the warehouse series table as doubles."""
    t = Tables(spark, data_dir)
    return t.series_store.where(F.col("ndvi").isNotNull()).select(
        "province_id", "date", F.col("ndvi").cast("double").alias("value")
    )


# --- pixel to zone -------------------------------------------------------


def pixel_zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells present in the pixel table, per zone containing their centre."""
    t = Tables(spark, data_dir)
    cells = geometry.zone_cells(t.zones)
    present = t.pixels.select("x", "y").distinct()
    return cells.join(present, ["x", "y"], "left_semi").select(
        F.col("zone_id").cast("bigint").alias("zone_id"), "x", "y"
    )


def clip_to_zone(spark: SparkSession, data_dir: str, zone_id: int = 1) -> DataFrame:
    """Pixel rows whose cell centre lies inside one zone, rows kept whole."""
    t = Tables(spark, data_dir)
    cells = geometry.zone_cells(t.zones.where(F.col("zone_id") == zone_id)).select("x", "y")
    rows = imagery.within_box(t.pixels, cells).select("scene_id", "date", "x", "y", "b8")
    return rows.join(cells, ["x", "y"], "left_semi").select("scene_id", "date", "x", "y", "b8")


def zonal_series(spark: SparkSession, data_dir: str, reducer: str = "mean") -> DataFrame:
    """Per zone, L2A scene and index: mean, median or max over the zone's cells."""
    t = Tables(spark, data_dir)
    scenes = imagery.select_scenes(t.scenes, "L2A")
    cells = geometry.zone_cells(t.zones)
    out = imagery.zonal_index_series(t.pixels, scenes, cells, LIBRARY_INDICES, reducer)
    return out.select(
        F.col("zone_id").cast("bigint").alias("zone_id"), "scene_id", "date", "index_name", "value"
    )


#: Normalised moisture and green chlorophyll indices as band formulas: name -> (formula, band of each variable).
REQUESTED_FORMULAS = {
    "GCVI": ("(NIR / GREEN) - 1", {"NIR": "b8", "GREEN": "b3"}),
    "NDMI": ("(NIR - SWIR) / (NIR + SWIR)", {"NIR": "b8", "SWIR": "b11"}),
}


def index_request(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("NDVI",),
    formulas: Mapping[str, tuple[str, Mapping[str, str]]] = REQUESTED_FORMULAS,
) -> DataFrame:
    """Zonal means of indices given by name or as formulas over bands; unknown names are skipped with a warning."""
    own = {n: band_formula(f, bands) for n, (f, bands) in formulas.items()}
    known = [n.upper() for n in names if n.upper() in INDEX_FUNCTIONS]
    for n in names:
        if n.upper() not in INDEX_FUNCTIONS:
            warnings.warn(f"unknown index {n!r} skipped", stacklevel=2)
    t = Tables(spark, data_dir)
    needed = sorted({b for _, bands in formulas.values() for b in bands.values()})
    scenes, cells = imagery.select_scenes(t.scenes, "L2A"), geometry.zone_cells(t.zones)
    out = imagery.zonal_index_series(t.pixels, scenes, cells, known, formulas=own, formula_bands=needed)
    return out.select(F.col("zone_id").cast("bigint").alias("zone_id"), "scene_id", "date", "index_name", "value")


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and date, the plain mean of that date's scene NDVI means."""
    t = Tables(spark, data_dir)
    scenes = imagery.select_scenes(t.scenes, "L2A")
    cells = geometry.zone_cells(t.zones)
    pts = imagery.zonal_index_series(t.pixels, scenes, cells, ["NDVI"], "mean")
    out = pts.groupBy("zone_id", "date").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_scenes")
    )
    return out.select(F.col("zone_id").cast("bigint").alias("zone_id"), "date", "value", "n_scenes")


# --- warehouse series ----------------------------------------------------


def min_obs_gate(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rows of provinces with at least ``n`` non-null NDVI observations."""
    t = Tables(spark, data_dir)
    rows = t.series_store.where(F.col("ndvi").isNotNull()).select("province_id", "date", "ndvi")
    return series.min_obs_gate(rows, ["province_id"], n)


def gap_fill(spark: SparkSession, data_dir: str, max_gap_days: int = 30) -> DataFrame:
    """Daily linearly interpolated NDVI per province."""
    pts = store_ndvi_points(spark, data_dir)
    return series.gap_fill(pts, ["province_id"], max_gap_days=max_gap_days)


def savgol_smooth(
    spark: SparkSession, data_dir: str, window_length: int = 11, polyorder: int = 2
) -> DataFrame:
    """Gap-filled NDVI per province with its Savitzky-Golay smoothed value."""
    pts = store_ndvi_points(spark, data_dir)
    return series.fill_and_smooth(
        pts, ["province_id"], window_length=window_length, polyorder=polyorder
    ).select("province_id", "date", "value", "value_smoothed")


def season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-series season record per province from the smoothed NDVI."""
    sm = savgol_smooth(spark, data_dir)
    return series.phenology(sm, ["province_id"])


def phenology_by_year(
    spark: SparkSession, data_dir: str, years: Sequence[int] = tuple(range(2019, 2025))
) -> DataFrame:
    """Season record per province and year on 1 April - 31 October (20+ points)."""
    sm = savgol_smooth(spark, data_dir)
    return series.phenology_by_year(sm, ["province_id"], years)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw/filled counts, filled date range and smoothed range/mean per province."""
    pts = store_ndvi_points(spark, data_dir)
    sm = series.fill_and_smooth(pts, ["province_id"])
    return series.series_stats(pts, sm, ["province_id"])


def seasonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and year, NDVI statistics over April to October inclusive."""
    t = Tables(spark, data_dir)
    return series.seasonal_stats(
        t.series_store.select("province_id", "date", "ndvi"), ["province_id"], value_col="ndvi"
    )


# --- production and library runs ------------------------------------------


def named_zone(zones: DataFrame, name: str) -> DataFrame:
    """The zones of exactly that name; an error lists the known names."""
    found = zones.where(F.col("name") == name)
    if found.isEmpty():
        known = sorted(r[0] for r in zones.select("name").distinct().limit(1000).collect())
        raise ValueError(f"unknown zone {name!r}; known are {known}")
    return found


def raw_zone_points(
    spark: SparkSession,
    data_dir: str,
    indices: Sequence[str],
    start: str | None,
    end: str | None,
    max_cloud: float,
    min_points: int,
    per_zone_scenes: bool,
    zone_name: str | None = None,
) -> DataFrame:
    """Scene-level zonal means ``zone_id, index_name, scene_id, date, value``.

    Series with fewer than ``min_points`` scene observations are dropped.
    """
    t = Tables(spark, data_dir)
    zones = t.zones if zone_name is None else named_zone(t.zones, zone_name)
    scenes = imagery.select_scenes(t.scenes, "L2A", start, end, max_cloud)
    scene_zone = imagery.scenes_over_zones(scenes, zones) if per_zone_scenes else None
    cells = geometry.zone_cells(zones)
    pts = imagery.zonal_index_series(
        t.pixels, scenes, cells, indices, "mean", scene_zone, start, end
    )
    pts = pts.withColumn("zone_id", F.col("zone_id").cast("bigint"))
    return series.min_obs_gate(pts, ["zone_id", "index_name"], min_points)


def season_zone_series(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-04-01",
    end: str = "2024-10-31",
    max_cloud: float = 30,
    indices: Sequence[str] = PRODUCTION_INDICES,
    min_points: int = 10,
    years: Sequence[int] = tuple(range(2019, 2025)),
    write: bool = True,
    zone_name: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Production run: daily gap-filled and smoothed series per zone and index, of all zones or of ``zone_name``.

    With ``write`` the run also stores, under ``output``, a folder that doesn't exist yet, the
    yearly season records (1 April to 31 October, 20 rows at least), the
    series stats per zone and index, one JSON document per zone (series,
    seasons and stats) and a status row per zone (processed or skipped,
    with counts), and the daily series itself, which is returned. The
    scene-level zonal means, the only pixel-scale result, are computed once
    and checkpointed for all of these outputs; the daily series built from
    them is cached only while the outputs are written.
    """
    raw = raw_zone_points(spark, data_dir, indices, start, end, max_cloud, 0, True, zone_name)
    keys = ["zone_id", "index_name"]
    if write:
        raw = cut_lineage(raw)
    gated = series.min_obs_gate(raw, keys, min_points)
    sm = series.fill_and_smooth(gated.select(*keys, "date", "value"), keys).select(
        "zone_id", "index_name", "date", "value", "value_smoothed"
    )
    if not write:
        return sm
    zones = Tables(spark, data_dir).zones
    if zone_name is not None:
        zones = zones.where(F.col("name") == zone_name)
    base = output or output_path(spark, "season_zone_run")
    return store_zone_run(spark, zones, raw, sm, years, min_points, base)


def store_zone_run(
    spark: SparkSession, zones: DataFrame, raw: DataFrame, sm: DataFrame, years: Sequence[int], min_points: int, base: str
) -> DataFrame:
    """Write a run's daily series, season records, stats, documents and status under ``base``; return the daily series.

    ``raw`` holds the scene-level zonal means, ``sm`` the smoothed series of those
    with ``min_points`` or more. A zone without any such series is skipped, with
    the reason in its status row.
    """
    keys = ["zone_id", "index_name"]
    # Cheap to rebuild from the zonal means, so kept in memory only.
    sm = sm.persist()
    records = series.phenology_by_year(sm, keys, years)
    stats = series.series_stats(series.min_obs_gate(raw, keys, min_points), sm, keys)
    zones = zones.select(F.col("zone_id").cast("bigint").alias("zone_id"), F.col("name").alias("province_name"))
    counts = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_raw"))
    status = zones.join(counts, "zone_id", "left").groupBy("zone_id", "province_name").agg(
        F.coalesce(F.sum("n_raw"), F.lit(0)).cast("bigint").alias("n_raw_points"),
        F.count_if(F.col("n_raw") >= min_points).alias("n_indices_processed"),
    )
    processed = F.col("n_indices_processed") > 0
    reason = F.when(processed, F.lit(None)).when(F.col("n_raw_points") == 0, "no observations").otherwise(f"fewer than {min_points} observations")
    status = status.withColumns({"status": F.when(processed, "processed").otherwise("skipped"), "reason": reason})
    records.write.parquet(f"{base}/seasons")
    stats.write.parquet(f"{base}/stats")
    status.write.parquet(f"{base}/status")
    docs = files.series_documents(*[x.withColumnRenamed("zone_id", "province_id") for x in (sm, records, zones, stats)])
    docs.write.partitionBy("slug").text(f"{base}/documents")
    sm.write.parquet(f"{base}/daily")
    sm.unpersist()
    return spark.read.parquet(f"{base}/daily")


def grove_season_run(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-04-01",
    end: str = "2024-10-31",
    max_cloud: float = 30,
    indices: Sequence[str] = PRODUCTION_INDICES,
    min_points: int = 10,
    years: Sequence[int] = tuple(range(2019, 2025)),
    output: str | None = None,
) -> DataFrame:
    """Monitoring run over orchards only: yearly season records per zone and index from clear pixels in stable groves.

    ``n_dates`` counts the dates of the season with an observation. Daily
    series, documents and a status per zone are written under ``output``, a
    folder that doesn't exist yet. Pixels and cloud probabilities of other scenes
    and of cells outside groves go before these tables are joined, so the joins grow
    with the groves. Up to ``BROADCAST_CELL_LIMIT`` grove cells go to all executors.
    """
    t = Tables(spark, data_dir)
    groves = cut_lineage(stable_mask(spark, data_dir).where("mask = 1").select("x", "y"))
    groves = imagery.bounded_broadcast(groves, imagery.BROADCAST_CELL_LIMIT)
    cells = geometry.zone_cells(t.zones).join(groves, ["x", "y"], "left_semi")
    scenes = imagery.select_scenes(t.scenes, "L2A", start, end, max_cloud)
    tasks = imagery.row_tasks(t.pixels)
    clouds = imagery.pixel_rows(t.cloud_prob, scenes, ["date", "probability"], start, end)
    clear = raster.preprocess(
        t.pixels, scenes, clouds, bands=imagery.index_bands(indices), start=start, end=end, tasks=tasks, cells=groves
    ).where("clear")
    pairs = imagery.scenes_over_zones(scenes, t.zones)
    keys = ["zone_id", "index_name"]
    raw = imagery.zonal_index_series(clear, scenes, cells, indices, "mean", pairs, start, end, tasks=tasks, copies=False)
    raw = cut_lineage(raw.withColumn("zone_id", F.col("zone_id").cast("bigint")))
    gated = series.min_obs_gate(raw, keys, min_points)
    sm = series.fill_and_smooth(gated.select(*keys, "date", "value"), keys).select(*keys, "date", "value", "value_smoothed")
    base = output or output_path(spark, "grove_season_run")
    store_zone_run(spark, t.zones, raw, sm, years, min_points, base)
    in_season = F.date_format("date", "MMdd").between("0401", "1031")
    seen = gated.where(in_season).groupBy(*keys, F.year("date").alias("year")).agg(F.count_distinct("date").alias("n_dates"))
    records = spark.read.parquet(f"{base}/seasons").join(seen, [*keys, "year"], "left").fillna(0, ["n_dates"])
    return records.select(*keys, "year", "n_dates", *series.PHENOLOGY_FIELDS)


def season_zone_records(
    spark: SparkSession, data_dir: str, years: Sequence[int] = tuple(range(2019, 2025)), zone_name: str | None = None
) -> DataFrame:
    """Yearly season records of the production run's smoothed series, of all zones or of ``zone_name``."""
    sm = season_zone_series(spark, data_dir, write=False, zone_name=zone_name)
    return series.phenology_by_year(sm, ["zone_id", "index_name"], years)


def zone_index_series(spark: SparkSession, data_dir: str, max_cloud: float = 20, write: bool = True) -> DataFrame:
    """Library run: one whole-series season record per zone and index.

    With ``write`` it also stores the daily series with the raw daily value
    joined by date, and one JSON document per zone (series and season per
    index), under the shared output folder.
    """
    raw = raw_zone_points(spark, data_dir, LIBRARY_INDICES, None, None, max_cloud, 5, False)
    keys = ["zone_id", "index_name"]
    if write:
        raw = cut_lineage(raw)
    sm = series.fill_and_smooth(raw.select(*keys, "date", "value"), keys)
    records = series.phenology(sm, keys)
    if not write:
        return records
    sm = sm.persist()
    raw_daily = raw.groupBy(*keys, "date").agg(F.avg("value").alias("value_raw"))
    base = output_path(spark, "zone_index_run")
    sm.join(raw_daily, [*keys, "date"], "left").write.parquet(f"{base}/daily")
    zones = Tables(spark, data_dir).zones.select(
        F.col("zone_id").cast("bigint").alias("province_id"), F.col("name").alias("province_name")
    )
    files.season_documents(
        sm.withColumnRenamed("zone_id", "province_id"), records.withColumnRenamed("zone_id", "province_id"), zones
    ).write.partitionBy("slug").text(f"{base}/documents")
    records.write.parquet(f"{base}/seasons")
    sm.unpersist()
    return spark.read.parquet(f"{base}/seasons")


def spectral_indices(spark: SparkSession, data_dir: str, reflectance_scale: float = 1.0) -> DataFrame:
    """Every distinct pixel row with NDVI, NDRE, EVI, GNDVI, MSAVI2 and GCVI."""
    t = Tables(spark, data_dir)
    px = t.pixels.select("scene_id", "x", "y", "b2", "b3", "b4", "b5", "b8")
    px = imagery.without_copies(px, ["scene_id", "x", "y"], imagery.row_tasks(t.pixels))
    names = ["NDVI", "NDRE", "EVI", "GNDVI", "MSAVI2", "GCVI"]
    return px.select(
        "scene_id", "x", "y", *[INDEX_FUNCTIONS[n](reflectance_scale).alias(n.lower()) for n in names]
    )
