"""Vector jobs: patch polygons, zone simplification, GeoJSON and raster round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import PandasUDFType

from grovewatch.grid import DEFAULT_GRID
from grovewatch.operators import geometry, imagery, patches, raster, vector
from grovewatch.plans.raster import stable_mask
from grovewatch.session import cut_lineage, output_path
from grovewatch.sources import geojson, rasters
from grovewatch.sources.tables import Tables


def polygonize(spark: SparkSession, data_dir: str, min_ha: float = 0.1, write: bool = True) -> DataFrame:
    """Outline polygons of 4-connected patches of stable-mask cells of at least 0.1 ha."""
    mask = stable_mask(spark, data_dir).where(F.col("mask") == 1).select("x", "y")
    lab = patches.label_patches(mask, connectivity=4)
    sized = patches.patch_sizes(lab)
    min_cells = min_ha / DEFAULT_GRID.cell_ha
    kept = sized.where(F.col("patch_size") >= F.lit(min_cells - 1e-9)).select("x", "y", "patch_id")
    outlines = cut_lineage(vector.patch_outlines(cut_lineage(kept)))
    if write:
        geojson.write_patch_outlines(outlines, output_path(spark, "patch_polygons"))
    return outlines.select(
        "n_cells",
        "n_holes",
        "boundary_edges",
        (F.col("n_cells") * F.lit(DEFAULT_GRID.cell_ha)).alias("area_ha"),
        "geometry",
    )


def simplify_zones(spark: SparkSession, data_dir: str, tolerance: float = 0.001) -> DataFrame:
    """Douglas-Peucker simplification of every zone ring, keeping rings that would collapse.

    Simplification runs per ring in vectorised Arrow batches.
    """
    t = Tables(spark, data_dir)
    rings = geometry.zone_rings(t.zones).select("zone_id", "poly_idx", "ring_idx", "ring")
    simplify = F.pandas_udf(
        vector.ring_simplifier(tolerance), "array<array<double>>", PandasUDFType.SCALAR
    )
    simp = rings.withColumn("ring", simplify("ring"))
    polys = simp.groupBy("zone_id", "poly_idx").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ring_idx", "ring"))), lambda s: s["ring"]).alias("poly")
    )
    zones = polys.groupBy("zone_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("poly_idx", "poly"))), lambda s: s["poly"]).alias("geom")
    )
    n = F.aggregate(
        F.transform("geom", lambda p: F.aggregate(p, F.lit(0), lambda a, r: a + F.size(r))),
        F.lit(0),
        lambda a, x: a + x,
    )
    return zones.select(F.col("zone_id").cast("bigint").alias("zone_id"), "geom", n.alias("n_vertices"))


def zone_features(zones: DataFrame) -> DataFrame:
    """``zone_id, feature``: each zone as a GeoJSON Feature string."""
    props = F.struct(F.col("zone_id"), F.col("name"), F.col("region"), F.col("area_ha"))
    return zones.select(F.col("zone_id"), geojson.feature_json(props, F.col("geom")).alias("feature"))


def zone_geojson_roundtrip(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Write zone features as GeoJSON (one collection and one file per zone) and read them back.

    ``features`` holds ``zone_id, feature`` rows (see ``zone_features``);
    features of other geometry types are written but skipped on reading.
    Returns one row per zone read back with its vertex, ring and polygon
    counts as stored.
    """
    base = output_path(spark, "zones_geojson")
    geojson.write_feature_collection(features, f"{base}/collection")
    geojson.write_feature_collections(
        features.where(F.col("zone_id").isNotNull()).withColumn("slug", F.col("zone_id").cast("string")),
        "slug",
        f"{base}/per_zone",
    )
    back = geojson.read_features(spark, f"{base}/collection")
    p = F.col("properties")
    return back.select(
        p["zone_id"].cast("bigint").alias("zone_id"),
        p["name"].alias("name"),
        p["region"].alias("region"),
        F.coalesce(p["area_ha"].cast("double"), F.lit(0.0)).alias("area_ha"),
        F.size("geom").cast("int").alias("n_polygons"),
        F.aggregate(F.transform("geom", F.size), F.lit(0), lambda a, x: a + x).alias("n_rings"),
        F.aggregate(
            F.transform("geom", lambda poly: F.aggregate(poly, F.lit(0), lambda a, r: a + F.size(r))),
            F.lit(0),
            lambda a, x: a + x,
        ).alias("n_vertices"),
    )


def raster_write(spark: SparkSession, data_dir: str, zone_id: int = 1) -> DataFrame:
    """Median 2023 NDVI of one zone's cells stored by tile with its grid spec, read back."""
    t = Tables(spark, data_dir)
    cells = geometry.zone_cells(t.zones.where(F.col("zone_id") == zone_id)).select("x", "y")
    rows = raster.season_pixels(imagery.within_box(t.pixels, cells), t.scenes, "2023-01-01", "2024-01-01", 20, ["b4", "b8"])
    rows = rows.join(cells, ["x", "y"], "left_semi")
    med = raster.index_median(rows).where(F.col("ndvi").isNotNull()).select("x", "y", F.col("ndvi").alias("value"))
    path = output_path(spark, "ndvi_raster")
    rasters.write_raster(med, path, DEFAULT_GRID)
    back, grid = rasters.read_raster(spark, path)
    if grid != DEFAULT_GRID:
        raise RuntimeError("grid spec did not survive the round trip")
    return back.select("x", "y", "value")

