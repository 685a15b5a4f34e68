"""Streaming ingest of pixel deliveries into per-zone 10-day NDVI composites.

New pixel files are read as a stream. Each micro-batch:

1. keeps L2A scenes under the cloud limit and joins cells to zones (both
   static tables);
2. drops pixels counted before: a bitmap for each scene and tile of cells marks
   them, and a batch reads only the months it touches, so a delivery may be late
   by any time;
3. aggregates ``sum(ndvi)``, ``count`` and ``max(ingested_at)`` per zone and
   10-day window of the acquisition date;
4. upserts those partial sums into the composite table.

The composite table is a series of Parquet versions, one per micro-batch:
batch ``n`` reads what earlier batches committed and writes version ``n`` to a
folder of its own, which the commit log then names, with the months whose
bitmaps it wrote anew. A batch replayed after a
restart therefore builds the same version again, and a half-written one is
never read, so rows are neither lost nor counted twice. Late rows
simply add to the sums of their window.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from grovewatch.functions.spectral import INDEX_FUNCTIONS
from grovewatch.operators import imagery

PIXEL_SCHEMA = T.StructType(
    [
        T.StructField("scene_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        *[T.StructField(b, T.IntegerType()) for b in ("b2", "b3", "b4", "b5", "b6", "b7", "b8", "b8a", "b11", "b12")],
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
STATE_SCHEMA = "zone_id bigint, window_start date, ndvi_sum double, n_obs bigint, last_ingested_at timestamp"

COMMIT_SCHEMA = "version bigint, attempt string, months array<string>"
SEEN_SCHEMA = "scene_id string, tile_x int, tile_y int, bits binary, attempt string, month string"


def window_start(date_col: str, origin: str, days: int):
    d = F.datediff(F.col(date_col), F.lit(origin).cast("date"))
    return F.date_add(F.lit(origin).cast("date"), (F.floor(d / days) * days).cast("int"))


def _commits(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """One row ``version, attempt, months`` for each committed version (below ``before`` when given); null without any.

    A replayed batch has several equal attempts, one of which counts.
    """
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_path}/_commits")
    except AnalysisException:
        return None
    if before is not None:
        log = log.where(F.col("version") < before)
    return log.groupBy("version").agg(F.min_by(F.struct("attempt", "months"), "attempt").alias("c")).select("version", "c.*")


def read_state(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The latest committed version of the composite table (optionally the latest before a batch id)."""
    log = _commits(spark, table_path, before)
    last = log.orderBy(F.desc("version")).first() if log is not None else None
    if last is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.parquet(f"{table_path}/{last['attempt']}")


PIXEL_KEY = ["scene_id", "x", "y"]
TILE_KEY = ["month", "scene_id", "tile_x", "tile_y"]
#: Cells of a tile; together as many as Spark's bitmaps have bits.
TILE_WIDTH, TILE_HEIGHT = 256, 128


def counted_pixels(spark: SparkSession, months: list[str], batch_id: int, table_path: str) -> DataFrame:
    """The bitmaps of pixels counted before a batch in the given months: one row for each scene and tile."""
    log = _commits(spark, table_path, batch_id)
    latest = [] if log is None else (
        log.select("version", "attempt", F.explode("months").alias("month")).where(F.col("month").isin(months))
        .groupBy("month").agg(F.max_by("attempt", "version").alias("attempt")).collect()
    )
    if not latest:
        return spark.createDataFrame([], SEEN_SCHEMA)
    return spark.read.schema(SEEN_SCHEMA).option("basePath", f"{table_path}/_seen").parquet(*[f"{table_path}/_seen/attempt={r['attempt']}/month={r['month']}" for r in latest])


def upsert_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Add one micro-batch's partial sums to the composite table as version ``batch_id``.

    Bitmaps and version are written first and committed after, so a reader
    never sees a half-written version.
    """
    spark, attempt = batch.sparkSession, f"v{batch_id}-{uuid.uuid4().hex[:12]}"
    cell = F.pmod("x", F.lit(TILE_WIDTH)) + F.pmod("y", F.lit(TILE_HEIGHT)) * TILE_WIDTH
    batch = batch.dropDuplicates(["zone_id", *PIXEL_KEY]).withColumns({
        "month": F.date_format("date", "yyyy-MM"),
        "tile_x": F.floor(F.col("x") / TILE_WIDTH).cast("int"),
        "tile_y": F.floor(F.col("y") / TILE_HEIGHT).cast("int"),
        "bit": cell.cast("int"),
    }).persist()
    # At most one for each month of the archive.
    months = sorted(r[0] for r in batch.select("month").distinct().collect())
    seen = counted_pixels(spark, months, batch_id, table_path)
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, F.col("bit") % 8) == 1, F.lit(False))
    rows = batch.join(seen, TILE_KEY, "left").where(~known)
    if months:
        fresh = batch.groupBy(*TILE_KEY).agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bits"))
        every = seen.select(*TILE_KEY, "bits").unionByName(fresh).groupBy(*TILE_KEY).agg(F.bitmap_or_agg("bits").alias("bits"))
        # A few tasks write each month, more only if it is large.
        every.withColumn("attempt", F.lit(attempt)).hint("rebalance", "month").write.mode("append").partitionBy("attempt", "month").parquet(f"{table_path}/_seen")
    part = rows.groupBy("zone_id", "window_start").agg(
        F.sum("ndvi").alias("b_sum"), F.count(F.lit(1)).alias("b_n"), F.max("ingested_at").alias("b_last")
    )
    old = read_state(spark, table_path, before=batch_id)
    merged = old.join(part, ["zone_id", "window_start"], "full_outer").select(
        "zone_id",
        "window_start",
        (F.coalesce("ndvi_sum", F.lit(0.0)) + F.coalesce("b_sum", F.lit(0.0))).alias("ndvi_sum"),
        (F.coalesce("n_obs", F.lit(0)) + F.coalesce("b_n", F.lit(0))).cast("bigint").alias("n_obs"),
        F.greatest("last_ingested_at", "b_last").alias("last_ingested_at"),
    )
    merged.write.parquet(f"{table_path}/{attempt}")
    spark.createDataFrame([(int(batch_id), attempt, months)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_path}/_commits")
    batch.unpersist()


def composite_stream(
    pixels_stream: DataFrame,
    scenes: DataFrame,
    zone_cells: DataFrame,
    max_cloud: float = 30,
    origin: str = "2019-01-01",
    days: int = 10,
) -> DataFrame:
    """The per-row stream feeding the upsert: pixel key and date, ``zone_id, window_start, ndvi, ingested_at``."""
    sel = imagery.scene_keys(imagery.select_scenes(scenes, "L2A", max_cloud=max_cloud))
    px = (
        pixels_stream.join(sel, "scene_id", "left_semi")
        .join(zone_cells.select(F.col("zone_id").cast("bigint").alias("zone_id"), "x", "y"), ["x", "y"])
    )
    return px.select(
        *PIXEL_KEY,
        "date",
        "zone_id",
        window_start("date", origin, days).alias("window_start"),
        INDEX_FUNCTIONS["NDVI"](1.0).alias("ndvi"),
        "ingested_at",
    ).where(F.col("ndvi").isNotNull())


def run_ingest(
    spark: SparkSession,
    source_path: str,
    scenes: DataFrame,
    zone_cells: DataFrame,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1000,
    days: int = 10,
) -> DataFrame:
    """Ingest every available delivery under ``source_path`` and stop; return the composites.

    Restarting with the same checkpoint and table resumes after the last
    committed batch.
    """
    stream = (
        spark.readStream.schema(PIXEL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(source_path)
    )
    rows = composite_stream(stream, scenes, zone_cells, days=days)
    query = (
        rows.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, table_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = read_state(spark, table_path)
    return state.select(
        "zone_id",
        "window_start",
        F.date_add("window_start", days).alias("window_end"),
        (F.col("ndvi_sum") / F.col("n_obs")).alias("ndvi_mean"),
        "n_obs",
        "last_ingested_at",
    )
