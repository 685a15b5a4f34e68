"""How good production forecasts have been: past harvests forecast from the harvests before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovewatch.plans.production import ground_truth
from grovewatch.plans.yields import bearing_classes
from grovewatch.session import cut_lineage, output_path
from grovewatch.sources.tables import Tables


def past_forecasts(labels: DataFrame, min_earlier: int = 4) -> DataFrame:
    """A forecast with its 10-90% interval for each label with at least ``min_earlier`` earlier ones of the zone.

    ``labels`` has province_id, year, tonnes (above 0) and bearing, the class of
    the year. A harvest is the zone's usual level times the effect of the
    bearing class. For each forecast year both are estimated from the years
    before it alone: the effect from all zones, as the mean distance from the
    zone's mean on a logarithmic scale, then the level from the zone's harvests
    without their effects. What these leave unexplained in the earlier years
    gives the interval, widened for levels that rest on few harvests. Rows grow
    with zones times pairs of years.
    """
    known = labels.select("province_id", "year", "bearing", F.log("tonnes").alias("size"))
    targets = known.select(F.col("year").alias("target")).distinct()
    earlier = known.join(F.broadcast(targets), F.col("year") < F.col("target"))
    means = earlier.groupBy("target", "province_id").agg(F.avg("size").alias("mean"), F.count(F.lit(1)).alias("n_earlier"))
    off = earlier.join(means, ["target", "province_id"]).where("n_earlier > 1")
    effects = off.groupBy("target", "bearing").agg(F.avg(F.col("size") - F.col("mean")).alias("effect"))
    plain = earlier.join(effects, ["target", "bearing"], "left").withColumn("plain", F.col("size") - F.coalesce("effect", F.lit(0.0)))
    levels = plain.groupBy("target", "province_id").agg(F.avg("plain").alias("level"), F.count(F.lit(1)).alias("n_earlier"))
    # The mean of n values lies closer to them than to the next one.
    wider = lambda: F.sqrt((F.col("n_earlier") + 1) / (F.col("n_earlier") - 1))
    rest = plain.join(levels.where(F.col("n_earlier") >= min_earlier), ["target", "province_id"]).withColumn("rest", (F.col("plain") - F.col("level")) * wider())
    spread = rest.groupBy("target").agg(F.percentile("rest", F.lit(0.1)).alias("low"), F.percentile("rest", F.lit(0.9)).alias("high"))
    rows = labels.withColumn("target", F.col("year")).join(levels.where(F.col("n_earlier") >= min_earlier), ["target", "province_id"])
    rows = rows.join(effects, ["target", "bearing"], "left").join(spread, "target")
    middle = F.col("level") + F.coalesce("effect", F.lit(0.0))
    return rows.select(
        "province_id",
        "year",
        F.col("tonnes").alias("actual_tonnes"),
        "n_earlier",
        F.exp(middle).alias("forecast_tonnes"),
        F.exp(middle + F.least("low", F.lit(0.0))).alias("ci_lower"),
        F.exp(middle + F.greatest("high", F.lit(0.0))).alias("ci_upper"),
        "bearing",
    )


def forecast_report(rows: DataFrame) -> DataFrame:
    """Errors and interval coverage overall, per year and per bearing class: ``scope, value`` and the figures."""
    error = F.abs(F.col("forecast_tonnes") - F.col("actual_tonnes"))
    inside = F.col("actual_tonnes").between(F.col("ci_lower"), F.col("ci_upper"))

    def part(scope: str, value: Column) -> DataFrame:
        return rows.groupBy(F.lit(scope).alias("scope"), value.cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("n"), F.avg(error).alias("mean_absolute_error"), F.avg(error / F.col("actual_tonnes")).alias("mean_relative_error"), F.avg(inside.cast("double")).alias("coverage")
        )

    return part("overall", F.lit("all")).unionByName(part("year", F.col("year"))).unionByName(part("bearing", F.col("bearing")))


def yield_backtest(spark: SparkSession, data_dir: str, min_earlier: int = 4, output: str | None = None) -> DataFrame:
    """Past harvests of the statistics office beside what was forecast from earlier ones.

    The forecasts and a report of errors and interval coverage are written
    under ``output``, a folder that doesn't exist yet.
    """
    t = Tables(spark, data_dir)
    official = ground_truth(t.production, t.zone_registry).where("source = 'stat_office' and production_tonnes > 0")
    classes = bearing_classes(official.select("year").distinct(), t.bearing_cycle).select("year", F.col("on_off_year").alias("bearing"))
    labels = cut_lineage(official.join(classes, "year").select("province_id", "year", F.col("production_tonnes").cast("double").alias("tonnes"), "bearing"))
    base = output or output_path(spark, "yield_backtest")
    past_forecasts(labels, min_earlier).write.parquet(f"{base}/forecasts")
    rows = spark.read.parquet(f"{base}/forecasts")
    forecast_report(rows).write.parquet(f"{base}/report")
    return rows.drop("bearing")
