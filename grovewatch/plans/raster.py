"""Raster jobs: cloud masking, composites, vegetation masks, patches and density."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovewatch.functions.spectral import INDEX_FUNCTIONS
from grovewatch.grid import DEFAULT_GRID
from grovewatch.operators import geometry, imagery, patches, raster, vector
from grovewatch.session import cut_lineage, output_path
from grovewatch.sources.rasters import write_raster
from grovewatch.sources.tables import BANDS, Tables

SEASON_2024 = ("2024-04-01", "2024-10-01")
SEASON_2023 = ("2023-04-01", "2023-10-01")
#: Grid rows between the same cell of two years when several years are labelled at once.
YEAR_BAND = 1 << 24


# --- clouds and shadows ---------------------------------------------------


def cloud_prob_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels of L2A scenes (cloud <= 60) with the probability of the same cell."""
    t = Tables(spark, data_dir)
    out = raster.cloud_prob_join(t.pixels, t.scenes, t.cloud_prob, ["b8"])
    return out.select("scene_id", "x", "y", "date", "b8", "probability")


def shadow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark cells lying down-sun of a cloud within the projected shadow length."""
    t = Tables(spark, data_dir)
    return raster.shadow_cells(t.scenes, t.cloud_prob, t.pixels)


def preprocess_scenes(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Cloud- and shadow-masked L2A pixels, also written partitioned by date."""
    t = Tables(spark, data_dir)
    out = raster.preprocess(t.pixels, t.scenes, t.cloud_prob, tasks=raster.mask_tasks(t.pixels))
    if write:
        path = output_path(spark, "masked_pixels")
        # Rebalance on date: each task writes few date folders, and AQE
        # splits a date that holds more rows than one task should write.
        out.hint("rebalance", "date").write.partitionBy("date").parquet(path)
        out = spark.read.parquet(path).select(*out.columns)
    return out


def preprocess_stats(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Scenes before and after masking, scenes removed and valid pixel counts."""
    t = Tables(spark, data_dir)
    sel = imagery.select_scenes(t.scenes, "L2A", max_cloud=60, cloud_inclusive=True)
    before = sel.agg(F.count(F.lit(1)).alias("scenes_before"))
    tasks = raster.mask_tasks(t.pixels)
    # Whether all bands are there is all that the count needs of them, so they go before rows are dealt and sorted.
    complete = F.greatest(*[F.col(b).isNull() for b in BANDS]) == F.lit(False)
    px = imagery.pixel_rows(t.pixels, sel, list(BANDS), tasks=tasks).select("scene_id", "x", "y", complete.alias("complete"))
    px = imagery.sorted_without_copies(px, ["scene_id", "x", "y"], tasks)
    valid = px.agg(F.count_if("complete").alias("valid_pixels_before"))
    masked = raster.preprocess(t.pixels, t.scenes, t.cloud_prob, tasks=tasks)
    after = masked.agg(
        F.count_distinct("scene_id").alias("scenes_after"),
        F.count_if("clear").alias("clear_pixels_after"),
    )
    out = before.join(after, how="inner").join(valid, how="inner")
    removed = F.col("scenes_before") - F.col("scenes_after")
    out = out.select(
        "scenes_before",
        "scenes_after",
        removed.alias("scenes_removed"),
        F.when(F.col("scenes_before") > 0, F.lit(100.0) * removed / F.col("scenes_before")).alias("pct_removed"),
        "valid_pixels_before",
        "clear_pixels_after",
    )
    if write:
        path = output_path(spark, "preprocess_stats")
        out.coalesce(1).write.json(path)
        out = spark.read.schema(out.schema).json(path)
    return out


# --- composites -----------------------------------------------------------


def composite(
    spark: SparkSession,
    data_dir: str,
    method: str = "median",
    start: str = SEASON_2024[0],
    end: str = SEASON_2024[1],
    max_cloud: float = 20,
) -> DataFrame:
    """Per cell and band (b2, b4, b8): median, mean, max or percentile_N over a season."""
    t = Tables(spark, data_dir)
    rows = raster.season_pixels(t.pixels, t.scenes, start, end, max_cloud, ["b2", "b4", "b8"])
    rows = rows.select("x", "y", *[F.col(b).cast("double").alias(b) for b in ("b2", "b4", "b8")])
    return imagery.cell_composite(rows, ["b2", "b4", "b8"], method)


def period_spine(start: str, end: str, n: int):
    """Column expression listing the half-open periods of ``n`` days in ``[start, end)``."""
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    count = F.ceil(F.datediff(e, s) / F.lit(n)).cast("int")
    return F.when(count > 0, F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda k: F.struct(
            F.date_add(s, k * n).alias("period_start"),
            F.least(F.date_add(s, (k + 1) * n), e).alias("period_end"),
        ),
    )).otherwise(F.array().cast("array<struct<period_start:date,period_end:date>>"))


def periodic_composites(
    spark: SparkSession,
    data_dir: str,
    start: str = "2023-04-01",
    end: str = "2023-10-31",
    n: int = 10,
    write: bool = True,
) -> DataFrame:
    """Cloud-masked median b4/b8 per N-day period anchored at ``start``, per cell.

    With ``write`` the composites are stored under the shared output folder
    together with the list of periods that received no clear pixel.
    """
    t = Tables(spark, data_dir)
    masked = raster.preprocess(t.pixels, t.scenes, t.cloud_prob, bands=["b4", "b8"], start=start, end=end)
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    rows = masked.where("clear")
    k = F.floor(F.datediff("date", s) / F.lit(n)).cast("int")
    rows = rows.withColumn("_k", k)
    comp = rows.groupBy("_k", "x", "y").agg(
        F.median(F.col("b4").cast("double")).alias("b4"), F.median(F.col("b8").cast("double")).alias("b8")
    )
    out = comp.select(
        F.date_add(s, F.col("_k") * n).alias("period_start"),
        F.least(F.date_add(s, (F.col("_k") + 1) * n), e).alias("period_end"),
        "x",
        "y",
        "b4",
        "b8",
    )
    if write:
        path = output_path(spark, "periodic_composites")
        out.write.parquet(path)
        out = spark.read.parquet(path)
        periods_without_rows(spark, out, start, end, n).write.parquet(output_path(spark, "empty_periods"))
    return out


def periods_without_rows(spark: SparkSession, comp: DataFrame, start: str, end: str, n: int) -> DataFrame:
    """Periods of ``[start, end)`` in steps of ``n`` days that hold no composite row."""
    spine = spark.range(1).select(F.explode(period_spine(start, end, n)).alias("p")).select("p.*")
    return spine.join(comp.select("period_start").distinct(), "period_start", "left_anti")


def empty_periods(
    spark: SparkSession, data_dir: str, start: str = "2023-04-01", end: str = "2023-10-31", n: int = 10
) -> DataFrame:
    """Periods of the periodic composites that received no clear pixel."""
    comp = periodic_composites(spark, data_dir, start, end, n, write=False)
    return periods_without_rows(spark, comp, start, end, n)


def rescale(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Block means of b4 and b8 over k x k cells per scene."""
    t = Tables(spark, data_dir)
    px = t.pixels.select("scene_id", "x", "y", "b4", "b8").dropDuplicates(["scene_id", "x", "y"])
    return px.groupBy(
        "scene_id",
        F.floor(F.col("x") / k).cast("int").alias("bx"),
        F.floor(F.col("y") / k).cast("int").alias("by"),
    ).agg(
        F.avg("b4").alias("b4"),
        F.avg("b8").alias("b8"),
        F.count(F.lit(1)).alias("n_cells"),
    )


# --- masks and patches ----------------------------------------------------


def _season_medians(t: Tables, max_cloud: float, indices=("NDVI",)) -> DataFrame:
    bands = imagery.index_bands(indices)
    rows = raster.season_pixels(t.pixels, t.scenes, *SEASON_2024, max_cloud, bands)
    return raster.index_median(rows, indices)


def threshold_mask(
    spark: SparkSession, data_dir: str, threshold: float = 0.4, min_cells: int = 10
) -> DataFrame:
    """0/1 vegetation mask from the 2024 season median NDVI, small patches removed."""
    t = Tables(spark, data_dir)
    med = _season_medians(t, 20)
    return raster.binary_mask(med, "ndvi", threshold, min_cells).select("x", "y", "ndvi", "mask")


def refined_mask(t: Tables, ndvi_threshold: float = 0.4, ndre_threshold: float = 0.3) -> DataFrame:
    """The NDVI ``mask`` of the 2024 season, and ``refined``: its product with the NDRE flag of the same composite."""
    med = _season_medians(t, 20, ("NDVI", "NDRE"))
    base = raster.binary_mask(med, "ndvi", ndvi_threshold, 10)
    flag = F.when(F.col("ndre").isNotNull(), F.when(F.col("ndre") >= ndre_threshold, 1).otherwise(0))
    return base.select("x", "y", "mask", (F.col("mask") * flag).cast("tinyint").alias("refined"))


def red_edge_refine(
    spark: SparkSession, data_dir: str, ndvi_threshold: float = 0.4, ndre_threshold: float = 0.3
) -> DataFrame:
    """Base NDVI mask multiplied by the NDRE >= 0.3 flag of the same composite."""
    return refined_mask(Tables(spark, data_dir), ndvi_threshold, ndre_threshold).drop("mask")


def patch_sieve(spark: SparkSession, data_dir: str, min_cells: int = 10) -> DataFrame:
    """Size of every 8-connected patch of composite cells with median NDVI >= 0.4."""
    t = Tables(spark, data_dir)
    med = _season_medians(t, 20)
    cells = med.where(F.col("ndvi") >= 0.4).select("x", "y")
    return patches.sieve(cells, min_cells).select("x", "y", "patch_id", "patch_size", "kept")


def _stability(t: Tables, denominator: str = "all", threshold: float = 0.4) -> DataFrame:
    """Per cell of the 2023 season: scenes counted, NDVI hits and stability flag."""
    sel = imagery.select_scenes(t.scenes, "L2A", *SEASON_2023, 20)
    px = imagery.pixel_rows(t.pixels, sel, ["b4", "b8"], *SEASON_2023).dropDuplicates(["scene_id", "x", "y"])
    ndvi = F.try_divide(F.col("b8").cast("double") - F.col("b4"), F.col("b8").cast("double") + F.col("b4"))
    per = px.groupBy("x", "y").agg(
        F.count_if(ndvi >= threshold).alias("hits"), F.count(ndvi).alias("n_valid")
    )
    if denominator == "valid":
        per = per.withColumn("n_scenes", F.col("n_valid"))
    else:
        per = raster.scene_cover_counts(per, sel)
    return per.withColumn("stable", F.col("hits") >= F.lit(0.7) * F.col("n_scenes"))


def stable_mask(spark: SparkSession, data_dir: str, denominator: str = "all", min_cells: int = 10) -> DataFrame:
    """Cells with NDVI >= 0.4 in at least 70% of the 2023 season's scenes, sieved."""
    t = Tables(spark, data_dir)
    st = _stability(t, denominator)
    sv = patches.sieve(st.where("stable").select("x", "y"), min_cells)
    out = st.join(sv.select("x", "y", "kept"), ["x", "y"], "left")
    mask = F.when(F.col("stable") & F.coalesce(F.col("kept"), F.lit(False)), 1).otherwise(0).cast("tinyint")
    return out.select("x", "y", F.col("n_scenes").cast("bigint"), F.col("hits").cast("bigint"), "stable", mask.alias("mask"))


def grove_mapping(spark: SparkSession, data_dir: str, min_cells: int = 10, write: bool = True) -> DataFrame:
    """Stable orchard patches of the 2023 season with size and bounding cells."""
    t = Tables(spark, data_dir)
    st = cut_lineage(_stability(t))
    kept = cut_lineage(patches.sieve(st.where("stable").select("x", "y"), min_cells).where("kept"))
    out = kept.groupBy("patch_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
    ).select(
        "patch_id",
        "n_cells",
        (F.col("n_cells") * F.lit(DEFAULT_GRID.cell_ha)).alias("area_ha"),
        "x_min",
        "x_max",
        "y_min",
        "y_max",
    )
    if write:
        from grovewatch.sources.geojson import write_patch_outlines

        mask = st.join(kept.select("x", "y").withColumn("m", F.lit(1)), ["x", "y"], "left").select(
            "x", "y", F.coalesce("m", F.lit(0)).cast("tinyint").alias("value")
        )
        write_raster(mask, output_path(spark, "grove_mask"))
        write_patch_outlines(vector.patch_outlines(kept.select("x", "y", "patch_id")), output_path(spark, "grove_patches"))
    return out


# --- coverage and density ---------------------------------------------------


def mask_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: mask cells, zone cells, fraction, hectares and square kilometres."""
    t = Tables(spark, data_dir)
    mask = threshold_mask(spark, data_dir)
    cells = geometry.zone_cells(t.zones)
    j = cells.join(mask, ["x", "y"])
    agg = j.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("zone_pixels"), F.count_if(F.col("mask") == 1).alias("mask_pixels")
    )
    return agg.select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        "zone_pixels",
        "mask_pixels",
        (F.col("mask_pixels") / F.col("zone_pixels")).alias("fraction"),
        (F.col("mask_pixels") * F.lit(0.01)).alias("mask_ha"),
        (F.col("mask_pixels") * F.lit(0.0001)).alias("mask_km2"),
    )


def grove_cells(t: Tables, threshold: float = 0.4, min_cells: int = 10) -> DataFrame:
    """Per cell of the 2024 season (cloud < 30): median and max NDVI, grove flag, patch."""
    rows = raster.season_pixels(t.pixels, t.scenes, *SEASON_2024, 30, ["b4", "b8"])
    ndvi = F.try_divide(F.col("b8").cast("double") - F.col("b4"), F.col("b8").cast("double") + F.col("b4"))
    per = rows.select("x", "y", ndvi.alias("ndvi")).groupBy("x", "y").agg(
        F.median("ndvi").alias("ndvi_median"), F.max("ndvi").alias("ndvi_max")
    )
    sv = patches.sieve(per.where(F.col("ndvi_median") > threshold).select("x", "y"), min_cells)
    return per.join(sv.where("kept").select("x", "y", "patch_id"), ["x", "y"], "left")


def season_groves(t: Tables, years: Sequence[int], threshold: float = 0.4, min_cells: int = 10) -> DataFrame:
    """Per year and cell seen from April to September: whether it lies in a grove patch.

    Cells, thresholds and patches are those of one season's grove area. All
    years are read in one pass, and their patches are found together: each year
    has a band of rows of its own on a taller grid, so no patch joins two years.
    """
    start, end = f"{min(years)}-04-01", f"{max(years)}-10-01"
    season = F.month("date").between(4, 9) & F.year("date").isin(list(years))
    sel = imagery.select_scenes(t.scenes, "L2A", start, end, 30).where(season)
    rows = imagery.pixel_rows(t.pixels, sel, ["date", "b4", "b8"], start, end).dropDuplicates(["scene_id", "x", "y"])
    ndvi = INDEX_FUNCTIONS["NDVI"](1.0)
    per = rows.groupBy(F.year("date").alias("year"), "x", "y").agg(F.median(ndvi).alias("ndvi_median")).where(F.col("ndvi_median").isNotNull())
    per = cut_lineage(per.withColumn("row", F.col("y") + (F.col("year") - min(years)) * YEAR_BAND))
    patch = patches.sieve(per.where(F.col("ndvi_median") > threshold).select("x", F.col("row").alias("y")), min_cells).where("kept")
    return per.join(patch.select("x", F.col("y").alias("row"), F.lit(True).alias("grove")), ["x", "row"], "left").select(
        "year", "x", "y", F.coalesce("grove", F.lit(False)).alias("grove")
    )


def grove_change(spark: SparkSession, data_dir: str, years: Sequence[int] = tuple(range(2020, 2025)), write: bool = True) -> DataFrame:
    """Hectares of grove kept, gained and lost since the year before, per zone and year.

    Only cells seen in both years are compared. With ``write`` the changed cells
    are stored with their grid spec: year, and 1 for gained or -1 for lost.
    """
    t = Tables(spark, data_dir)
    groves = season_groves(t, sorted({*years, *(y - 1 for y in years)}))
    before = groves.select((F.col("year") + 1).alias("year"), "x", "y", F.col("grove").alias("was"))
    change = cut_lineage(groves.where(F.col("year").isin(list(years))).join(before, ["year", "x", "y"]))
    if write:
        moved = change.where("grove <> was").select("x", "y", "year", F.when(F.col("grove"), 1).otherwise(-1).cast("tinyint").alias("value"))
        write_raster(moved, output_path(spark, "grove_change"))
    counted = geometry.zone_cells(t.zones).join(change, ["x", "y"]).groupBy("zone_id", "year").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.expr("grove and was")).alias("kept"),
        F.count_if(F.expr("grove and not was")).alias("gained"),
        F.count_if(F.expr("was and not grove")).alias("lost"),
    )
    spine = t.zones.select("zone_id", F.explode(F.lit(list(years))).alias("year"))
    full = spine.join(counted, ["zone_id", "year"], "left").fillna(0)
    hectares = [(F.col(c) * F.lit(DEFAULT_GRID.cell_ha)).alias(f"{c}_ha") for c in ("kept", "gained", "lost")]
    return full.select(F.col("zone_id").cast("bigint").alias("zone_id"), "year", "n_cells", *hectares)


def _grove_by_zone(t: Tables) -> DataFrame:
    cells = geometry.zone_cells(t.zones)
    g = cells.join(grove_cells(t), ["x", "y"])
    return g.groupBy("zone_id").agg(
        F.count("ndvi_median").alias("n_valid_pixels"),
        F.count("patch_id").alias("grove_cells"),
        F.count_distinct("patch_id").alias("n_patches"),
        F.count_if(F.col("ndvi_max") > 0.6).alias("n_canopy_pixels"),
    )


def grove_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grove hectares, patch count, mean patch size and coverage per zone (2024 season)."""
    t = Tables(spark, data_dir)
    return _grove_area_from(t, _grove_by_zone(t)).drop("n_canopy_pixels")


def _grove_area_from(t: Tables, g: DataFrame) -> DataFrame:
    zones = t.zones.select(F.col("zone_id"))
    j = zones.join(g, "zone_id", "left").fillna(0, ["n_valid_pixels", "grove_cells", "n_patches", "n_canopy_pixels"])
    ha = F.col("grove_cells") * F.lit(DEFAULT_GRID.cell_ha)
    return j.select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        ha.alias("grove_ha"),
        F.col("n_patches").cast("bigint").alias("n_patches"),
        F.when(F.col("n_patches") > 0, ha / F.col("n_patches")).otherwise(F.lit(0.0)).alias("mean_patch_ha"),
        F.when(F.col("n_valid_pixels") > 0, F.lit(100.0) * F.col("grove_cells") / F.col("n_valid_pixels"))
        .otherwise(F.lit(0.0))
        .alias("coverage_pct"),
        F.col("n_valid_pixels").cast("bigint").alias("n_valid_pixels"),
        F.col("n_canopy_pixels").cast("bigint").alias("n_canopy_pixels"),
    )


def tree_estimate(
    n: F.Column, grove_ha: F.Column, scale: float = 10.0, spacing: float = 6.0, diameter: float = 4.0
) -> tuple[F.Column, F.Column]:
    """Tree count and confidence from canopy pixels and grove hectares."""
    pixels_per_tree = math.pi * (diameter / 2) ** 2 / (scale * scale)
    canopy = n / F.lit(pixels_per_tree)
    grid = grove_ha * F.lit(10000 / spacing**2)
    ratio = F.least(canopy, grid) / F.greatest(canopy, grid)
    mean = (canopy + grid) / 2
    est = (
        F.when(n == 0, F.lit(0.0))
        .when(grove_ha <= 0, canopy)
        .when(ratio > 0.8, mean)
        .when(ratio > 0.6, mean)
        .otherwise(grid)
    )
    conf = F.when(n == 0, "low").when(grove_ha <= 0, "low").when(ratio > 0.8, "medium").otherwise("low")
    count = (F.bround(est / 100, 0) * 100).cast("bigint")
    return count, conf


def tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree count per zone blending canopy pixels with a planting-grid estimate."""
    t = Tables(spark, data_dir)
    ga = _grove_area_from(t, _grove_by_zone(t))
    count, conf = tree_estimate(F.col("n_canopy_pixels"), F.col("grove_ha"))
    return ga.select("zone_id", "n_canopy_pixels", count.alias("tree_count"), conf.alias("confidence"))


def density_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary density metric per zone: tree count at medium/high confidence, else grove area."""
    t = Tables(spark, data_dir)
    ga = _grove_area_from(t, _grove_by_zone(t))
    count, conf = tree_estimate(F.col("n_canopy_pixels"), F.col("grove_ha"))
    d = ga.select("zone_id", "grove_ha", count.alias("tree_count"), conf.alias("confidence"))
    use_trees = F.col("confidence").isin("medium", "high")
    return d.select(
        "zone_id",
        "grove_ha",
        "tree_count",
        "confidence",
        F.when(use_trees, "tree_count").otherwise("grove_area_ha").alias("primary_metric"),
        F.when(use_trees, F.col("tree_count").cast("double")).otherwise(F.col("grove_ha")).alias("primary_value"),
    )
