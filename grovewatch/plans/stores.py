"""Jobs that store the pixel tables for later reads: along a curve for zones, in buckets for masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovewatch.operators import geometry, imagery, raster
from grovewatch.session import output_path
from grovewatch.sources import stores
from grovewatch.sources.tables import BANDS, Tables

PIXEL_KEY = ("scene_id", "x", "y")


def store_cells(spark: SparkSession, data_dir: str, output: str | None = None) -> str:
    """Write the pixel table in the order of its cells along a curve; returns the folder, which must not exist yet."""
    path = output or output_path(spark, "pixels_along_curve")
    stores.write_along_curve(Tables(spark, data_dir).pixels, path)
    return path


def clip_from_store(spark: SparkSession, data_dir: str, zone_id: int = 1, store: str | None = None) -> DataFrame:
    """Pixel rows inside one zone, read from a store along a curve; without a ``store`` one is written first."""
    cells = geometry.zone_cells(Tables(spark, data_dir).zones.where(F.col("zone_id") == zone_id))
    rows = stores.read_cells(spark, store or store_cells(spark, data_dir), cells)
    return rows.select("scene_id", "date", "x", "y", "b8")


def store_for_masking(spark: SparkSession, data_dir: str, output: str | None = None, bucket_rows: int = 250_000) -> str:
    """Write pixels and cloud probabilities without copies, in buckets by scene and cell; returns the folder, which must not exist yet.

    A task that masks holds the rows of a bucket several times, to sort and to join them: about 2 KB a row.
    """
    t, path = Tables(spark, data_dir), output or output_path(spark, "masking_tables")
    buckets = max(8, -(-t.pixels.count() // bucket_rows))
    for name, rows in (("pixels", t.pixels.select(*PIXEL_KEY, "date", *BANDS)), ("cloud_prob", t.cloud_prob)):
        stores.write_buckets(imagery.without_copies(rows, PIXEL_KEY, buckets), f"{path}/{name}", PIXEL_KEY, buckets)
    return path


def masked_from_store(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, store: str | None = None
) -> DataFrame:
    """Cloud- and shadow-masked pixels of the bands b4 and b8 from bucketed tables; without a ``store`` they are written first.

    Pixels meet their cloud probabilities where they lie: only clouds and dark
    cells, which shadows need side by side, are shuffled.
    """
    path = store or store_for_masking(spark, data_dir)
    pixels, clouds = (stores.read_buckets(spark, f"{path}/{name}") for name in ("pixels", "cloud_prob"))
    return raster.preprocess(pixels, Tables(spark, data_dir).scenes, clouds, bands=["b4", "b8"], start=start, end=end)
