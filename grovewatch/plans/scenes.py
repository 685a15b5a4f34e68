"""Scene catalogue jobs: scans, seasons, first scenes and collection summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grovewatch.operators import imagery
from grovewatch.session import output_path
from grovewatch.sources.tables import BANDS, Tables

SCENE_COLUMNS = ("scene_id", "tile", "ts", "date", "cloud_pct", "sun_azimuth", "sun_zenith")


def scene_scan(
    spark: SparkSession,
    data_dir: str,
    zone_id: int = 1,
    start: str = "2023-04-01",
    end: str = "2023-10-01",
    max_cloud: float = 20,
    product: str = "L2A",
) -> DataFrame:
    """Scenes of a product meeting a zone's bbox in ``[start, end)`` under a cloud limit."""
    imagery.check_product(product)
    t = Tables(spark, data_dir)
    scenes = imagery.select_scenes(t.scenes, product, start, end, max_cloud)
    zone = t.zones.where(F.col("zone_id") == zone_id)
    pairs = imagery.scenes_over_zones(scenes, zone)
    return scenes.join(pairs.select("scene_id"), "scene_id", "left_semi").select(*SCENE_COLUMNS)


def season_filter(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    month_start: int = 4,
    month_end: int = 10,
    include_end_month: bool = False,
) -> DataFrame:
    """One year's growing-season pixel rows, April up to the end month."""
    t = Tables(spark, data_dir)
    start = F.make_date(F.lit(year), F.lit(month_start), F.lit(1))
    end_first = F.make_date(F.lit(year), F.lit(month_end), F.lit(1))
    end = F.add_months(end_first, 1) if include_end_month else end_first
    px = t.pixels.where((F.col("date") >= start) & (F.col("date") < end))
    return px.select("scene_id", "date", "x", "y", "b4", "b8")


def first_scenes(spark: SparkSession, data_dir: str, n: int = 10, product: str = "L2A") -> DataFrame:
    """The first ``n`` distinct scenes of a product by acquisition time (top-k)."""
    t = Tables(spark, data_dir)
    s = imagery.select_scenes(t.scenes, product)
    w = Window.orderBy("ts", "scene_id")
    top = s.select("scene_id", "ts", "cloud_pct").orderBy("ts", "scene_id").limit(n)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "scene_id", "ts", "cloud_pct"
    )


def collection_stats(
    spark: SparkSession,
    data_dir: str,
    zone_id: int = 1,
    start: str = "2023-04-01",
    end: str = "2023-10-01",
    max_cloud: float = 20,
    product: str = "L2A",
    max_entries: int = 1000,
    write: bool = True,
) -> DataFrame:
    """Count, first/last time and the first scene entries of a scene selection.

    The entry list is a bounded top-k (``max_entries``) built with
    ``min_by``-style ordering inside one aggregate; the summary row is also
    written as a JSON file under the shared output folder.
    """
    sel = scene_scan(spark, data_dir, zone_id, start, end, max_cloud, product)
    top = sel.orderBy("ts", "scene_id").limit(max_entries)
    entries = top.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("ts", "scene_id", "date", "cloud_pct"))),
            lambda e: F.struct(
                e["scene_id"].alias("scene_id"), e["date"].alias("date"), e["cloud_pct"].alias("cloud_pct")
            ),
        ).alias("entries")
    )
    summary = sel.agg(
        F.count(F.lit(1)).alias("n_scenes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    out = summary.join(entries, how="left").select("n_scenes", "first_ts", "last_ts", "entries")
    if write:
        path = output_path(spark, "collection_stats")
        out.coalesce(1).write.json(path)
    return out


def delivery_audit(spark: SparkSession, data_dir: str, revisit_days: int = 5) -> DataFrame:
    """Per tile and month of L2A deliveries: missed passes, absent and empty cells, missing cloud layers, longest delay.

    A tile is due every ``revisit_days`` between two of its acquisitions. Its
    cells are all that any scene ever delivered. Repeated rows count once.
    """
    t = Tables(spark, data_dir)
    scenes = t.scenes.where(F.col("product") == "L2A").dropDuplicates(["scene_id"]).select("scene_id", "tile", "date", "ts", "cloud_pct")
    day = Window.partitionBy("tile").orderBy("date")
    gaps = scenes.select("tile", "date").distinct().withColumn("next", F.lead("date").over(day)).where(F.datediff("next", "date") > revisit_days)
    due = F.sequence(F.date_add("date", revisit_days), F.date_sub("next", 1), F.expr(f"interval {revisit_days} days"))
    missed = gaps.select("tile", F.explode(due).alias("date")).groupBy("tile", F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n_missed"))
    empty = F.least(*[F.col(b).isNull() for b in BANDS])
    pixels = t.pixels.select("scene_id", "x", "y", "ingested_at", empty.alias("empty")).join(scenes.select("scene_id", "tile"), "scene_id")
    pixels = imagery.without_copies(pixels, ["scene_id", "x", "y"], imagery.row_tasks(t.pixels))
    by_scene = pixels.groupBy("scene_id").agg(F.count(F.lit(1)).alias("cells"), F.count_if("empty").alias("empty"), F.max("ingested_at").alias("last"))
    by_tile = pixels.select("tile", "x", "y").distinct().groupBy("tile").agg(F.count(F.lit(1)).alias("all_cells"))
    layers = t.cloud_prob.select("scene_id").distinct().withColumn("layer", F.lit(True))
    rows = scenes.join(by_scene, "scene_id", "left").join(by_tile, "tile", "left").join(layers, "scene_id", "left")
    delay = (F.unix_micros("last") - F.unix_micros("ts")) / 86_400_000_000
    months = rows.groupBy("tile", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scenes"),
        F.sum(F.coalesce("all_cells", F.lit(0)) - F.coalesce("cells", F.lit(0))).alias("n_absent_cells"),
        F.sum(F.coalesce("empty", F.lit(0))).alias("n_empty_cells"),
        F.count_if((F.col("cloud_pct") <= 60) & F.col("layer").isNull()).alias("n_no_cloud_layer"),
        F.max(delay).alias("max_delay_days"),
    )
    counts = ("n_scenes", "n_missed", "n_absent_cells", "n_empty_cells", "n_no_cloud_layer")
    return months.join(missed, ["tile", "month"], "full_outer").select("tile", "month", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "max_delay_days")
