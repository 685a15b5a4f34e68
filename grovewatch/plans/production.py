"""Production statistics in the warehouse: the ground-truth table and oil labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grovewatch.functions import text
from grovewatch.plans.load import to_decimal
from grovewatch.session import output_path
from grovewatch.sources.tables import Tables

#: Tonnes of oil from a tonne of fruit, by region in lower case; others give the default.
EXTRACTION_RATES = {"marmara": 0.15}
DEFAULT_RATE = 0.20


def place_key(name: Column) -> Column:
    """Names that differ in outer white space, case or Turkish letters have the same key."""
    return text.loose_name(F.regexp_replace(name, r"^\s+|\s+$", ""))


def usable_figure(value: Column, precision: int, scale: int) -> Column:
    """The figure unrounded; null if it is no finite number from 0 up or too large for its column."""
    fine = ~F.isnan(value) & (value >= 0) & (value < F.lit(float("inf"))) & to_decimal(value, precision, scale).isNotNull()
    return F.when(fine, value)


def checked_statistics(production: DataFrame, registry: DataFrame) -> DataFrame:
    """Production rows with their register id, unrounded ``tonnes`` and ``hectares``, and the ``reason`` to reject them.

    Reasons, the first that applies: unknown_province (no registered name has
    the province's key, or several have), no_production, conflict (rows of one
    zone, year and source that differ in tonnes or hectares).
    """
    known = registry.groupBy(place_key(F.col("name")).alias("_key")).agg(F.min("id").alias("province_id"), F.count_distinct("id").alias("_ids"))
    known = known.where("_ids = 1").select("_key", F.col("province_id").cast("bigint").alias("province_id"))
    rows = production.withColumns(
        {
            "_key": place_key(F.col("province")),
            "tonnes": usable_figure(F.col("production_tonnes"), 12, 2),
            "hectares": usable_figure(F.col("area_harvested_ha"), 12, 2),
        }
    ).join(known, "_key", "left")
    early = F.when(F.col("province_id").isNull(), "unknown_province").when(F.col("tonnes").isNull(), "no_production")
    rows = rows.withColumn("reason", early).drop("_key")
    same = Window.partitionBy("province_id", "year", "source", F.col("reason").isNull())
    differ = F.size(F.collect_set(F.struct("tonnes", "hectares")).over(same)) > 1
    return rows.withColumn("reason", F.coalesce("reason", F.when(differ, "conflict")))


def ground_truth(production: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per zone, year and source of the usable statistics; the yield is recomputed."""
    good = checked_statistics(production, registry).where(F.col("reason").isNull())
    good = good.dropDuplicates(["province_id", "year", "source"])
    return good.select(
        "province_id",
        F.col("year").cast("int").alias("year"),
        "source",
        to_decimal(F.col("tonnes"), 12, 2).alias("production_tonnes"),
        to_decimal(F.col("hectares"), 12, 2).alias("area_harvested_ha"),
        to_decimal(F.try_divide("tonnes", "hectares"), 8, 4).alias("yield_tonnes_per_ha"),
    )


def ground_truth_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the ground-truth table and the quarantined rows with their reason; return the table.

    Both go to ``output``, a folder that doesn't exist yet.
    """
    t = Tables(spark, data_dir)
    base = output or output_path(spark, "ground_truth")
    rejected = checked_statistics(t.production, t.zone_registry).where(F.col("reason").isNotNull())
    rejected.select(*t.production.columns, "province_id", "reason").write.parquet(f"{base}/quarantine")
    ground_truth(t.production, t.zone_registry).write.parquet(f"{base}/ground_truth")
    return spark.read.parquet(f"{base}/ground_truth")


def oil_labels(spark: SparkSession, data_dir: str, rates: Mapping[str, float] = EXTRACTION_RATES) -> DataFrame:
    """Oil tonnes per zone and year from the statistics office's fruit tonnes.

    A year is a likely off-year when its fruit lies more than 30% below the
    zone's mean; zones with fewer than six years, less than three bearing
    cycles, are left open.
    """
    t = Tables(spark, data_dir)
    fruit = ground_truth(t.production, t.zone_registry).where(F.col("source") == "stat_office")
    zones = t.zones.select(F.col("zone_id").cast("bigint").alias("province_id"), "region")
    rows = fruit.join(zones, "province_id").select("province_id", "year", "region", F.col("production_tonnes").cast("double").alias("fruit_tonnes"))
    place, rate = F.lower(F.trim("region")), F.lit(DEFAULT_RATE)
    for region, value in rates.items():
        rate = F.when(place == region, F.lit(value)).otherwise(rate)
    zone = Window.partitionBy("province_id")
    low = F.col("fruit_tonnes") < 0.7 * F.avg("fruit_tonnes").over(zone)
    return rows.select(
        "province_id", "year", "region", "fruit_tonnes", (F.col("fruit_tonnes") * rate).alias("oil_tonnes"), F.when(F.count(F.lit(1)).over(zone) >= 6, low).alias("likely_off_year")
    )
