"""Tasks that drop copies of pixel rows get shares of a bounded size, however large the table is."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from grovewatch.operators import imagery
from grovewatch.plans import scenes, series, stores
from grovewatch.sources.tables import BANDS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up tables: 10 scenes of 60 cells in one zone."""
    path = str(tmp_path_factory.mktemp("tables"))
    day = F.date_add(F.lit(dt.date(2024, 5, 1)), (F.col("id") % 10).cast("int") * 5)
    rows = spark.range(600).select(
        F.concat(F.lit("s"), F.col("id") % 10).alias("scene_id"), day.alias("date"),
        F.floor(F.col("id") / 10).cast("int").alias("x"), F.lit(0).alias("y"),
        *[(F.col("id") + 100 * k).cast("int").alias(b) for k, b in enumerate(BANDS, 1)],
        day.cast("timestamp").alias("ingested_at"),
    )
    rows.write.parquet(f"{path}/pixels.parquet")
    rows.select("scene_id", "date", "x", "y", F.lit(5).alias("probability")).write.parquet(f"{path}/cloud_prob.parquet")
    rows.where("x = 0").select(
        "scene_id", F.lit("L2A").alias("product"), F.lit("T1").alias("tile"), "date", F.col("ingested_at").alias("ts"), F.lit(1.0).alias("cloud_pct")
    ).write.parquet(f"{path}/scenes.parquet")
    ring = [[26.35, 39.9], [26.35, 39.898], [26.42, 39.898], [26.42, 39.9], [26.35, 39.9]]
    spark.createDataFrame([(1, "A", [[ring]])], "zone_id bigint, name string, geom array<array<array<array<double>>>>").write.parquet(f"{path}/zones.parquet")
    return path


def copies_are_dropped_in(rows, tasks: int) -> bool:
    return f", {tasks}), REPARTITION_BY_NUM" in rows._jdf.queryExecution().executedPlan().toString()


def zones_are_joined_in(rows, tasks: int) -> bool:
    """Whether pixel rows and zone cells meet in that many tasks."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"hashpartitioning\(x#\d+, y#\d+, (\d+)\)", plan)) == {str(tasks)}


@pytest.fixture
def many_cells(spark, monkeypatch):
    """Zone cells count as too many to go to all executors."""
    monkeypatch.setattr(imagery, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(imagery, "BROADCAST_CELL_LIMIT", 1, raising=False)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_index_request_with_many_zone_cells(spark, folder, many_cells):
    out = series.index_request(spark, folder)
    assert zones_are_joined_in(out, 60) and out.count() == 30


def test_daily_mean_with_many_zone_cells(spark, folder, many_cells):
    out = series.daily_mean(spark, folder)
    assert zones_are_joined_in(out, 60) and out.count() == 10


def test_daily_mean_with_many_scenes(spark, folder, many_cells, monkeypatch):
    monkeypatch.setattr(imagery, "BROADCAST_SCENE_LIMIT", 1)
    out = series.daily_mean(spark, folder)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Rows are dealt before they are joined, and not again by the join.
    assert re.search(r"SortMergeJoin \[scene_id#\d+\].*?hashpartitioning\(scene_id#\d+, 60\), REPARTITION_BY_NUM", plan, re.DOTALL)
    assert out.count() == 10


def test_zonal_series(spark, folder, monkeypatch):
    monkeypatch.setattr(imagery, "ROWS_PER_TASK", 10, raising=False)
    out = series.zonal_series(spark, folder)
    assert copies_are_dropped_in(out, 60) and out.count() == 50


def test_masking_buckets(spark, tmp_path):
    # Made-up rows, more than eight buckets should hold.
    rows = spark.range(2_100_000).select(
        F.lit("s").alias("scene_id"), F.lit(dt.date(2024, 5, 1)).alias("date"), F.col("id").cast("int").alias("x"), F.lit(0).alias("y")
    )
    rows.select("*", *[F.lit(1).alias(b) for b in BANDS]).write.parquet(f"{tmp_path}/pixels.parquet")
    rows.limit(10).withColumn("probability", F.lit(5)).write.parquet(f"{tmp_path}/cloud_prob.parquet")
    store = stores.store_for_masking(spark, str(tmp_path))
    assert spark.read.json(f"{store}/pixels/layout").first()["buckets"] == 9
    assert spark.read.parquet(f"{store}/pixels/rows").count() == 2_100_000


def test_index_request(spark, folder, monkeypatch):
    monkeypatch.setattr(imagery, "ROWS_PER_TASK", 10, raising=False)
    out = series.index_request(spark, folder)
    assert copies_are_dropped_in(out, 60) and out.count() == 30


def test_delivery_audit(spark, folder, monkeypatch):
    monkeypatch.setattr(imagery, "ROWS_PER_TASK", 10, raising=False)
    out = scenes.delivery_audit(spark, folder)
    assert copies_are_dropped_in(out, 60) and out.agg(F.sum("n_scenes")).first()[0] == 10


def test_spectral_indices(spark, folder, monkeypatch):
    monkeypatch.setattr(imagery, "ROWS_PER_TASK", 10, raising=False)
    out = series.spectral_indices(spark, folder)
    assert copies_are_dropped_in(out, 60) and out.count() == 600


def test_daily_mean(spark, folder, monkeypatch):
    monkeypatch.setattr(imagery, "ROWS_PER_TASK", 10, raising=False)
    out = series.daily_mean(spark, folder)
    assert copies_are_dropped_in(out, 60) and out.count() == 10
