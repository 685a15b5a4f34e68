"""How far the grove masks agree with surveyed parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovewatch.operators import landcover
from grovewatch.plans import raster
from grovewatch.session import cut_lineage, output_path
from grovewatch.sources.tables import Tables


def grove_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """mask_name, x, y, grove: what each way of mapping groves says of the cells that it judges.

    Both NDVI masks come from one composite, so the season's pixels are read
    once for the two.
    """
    t = Tables(spark, data_dir)
    say = lambda name, grove: F.struct(F.lit(name).alias("mask_name"), F.coalesce(grove, F.lit(False)).alias("grove"))
    each = F.explode(F.array(say("threshold_mask", F.col("mask") == 1), say("red_edge_refine", F.col("refined") == 1)))
    indices = raster.refined_mask(t).select("x", "y", each.alias("m")).select("m.mask_name", "x", "y", "m.grove")
    stable = raster.stable_mask(spark, data_dir).select(F.lit("stable_mask").alias("mask_name"), "x", "y", (F.col("mask") == 1).alias("grove"))
    area = raster.grove_cells(t).where("ndvi_median is not null")
    area = area.select(F.lit("grove_area").alias("mask_name"), "x", "y", F.col("patch_id").isNotNull().alias("grove"))
    return indices.unionByName(stable).unionByName(area)


def agreement(masks: DataFrame, parcels: DataFrame) -> DataFrame:
    """Cells of surveyed parcels per mask and class, and how many of them the mask takes for groves.

    A cell counts once for each parcel that it lies in. Repeated parcel rows
    count once.
    """
    cells = landcover.parcel_cells(parcels.select("parcel_id", "class", "geom").distinct())
    counted = masks.join(cells, ["x", "y"]).groupBy("mask_name", "label").agg(F.count(F.lit(1)).alias("n_cells"), F.count_if("grove").alias("n_grove"))
    return counted.withColumn("grove_pct", 100 * F.col("n_grove") / F.col("n_cells"))


def marked_classes(rows: DataFrame) -> DataFrame:
    """Per mask and class, the share of the parcel cells marked as groves that are of this class.

    For the grove crop it says how far the mask can be trusted. It is null for
    a mask that marks no parcel cell.
    """
    marked = rows.groupBy("mask_name").agg(F.sum("n_grove").alias("n_marked"))
    share = F.try_divide(100 * F.col("n_grove"), F.col("n_marked"))
    return rows.join(marked, "mask_name").select("mask_name", "label", "n_marked", share.alias("marked_pct"))


def mask_accuracy(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The four grove masks judged by surveyed parcels.

    For the grove crop, ``grove_pct`` is the share of its cells that a mask
    finds; for other classes it is the share wrongly taken for groves. What the
    marked cells are is stored as a table in the folder ``output``.
    """
    rows = cut_lineage(agreement(grove_masks(spark, data_dir), Tables(spark, data_dir).parcels))
    marked_classes(rows).write.parquet(output or output_path(spark, "mask_accuracy"))
    return rows
