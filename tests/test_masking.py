"""Masking shares its rows among tasks of a bounded size, and its result doesn't depend on them."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from grovewatch.operators import geometry, imagery, raster
from grovewatch.plans import raster as jobs
from grovewatch.plans import series
from grovewatch.sources.tables import BANDS, Tables

DAY = dt.date(2024, 5, 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def same_rows(a, b) -> bool:
    return sorted(map(str, a.select(*b.columns).collect())) == sorted(map(str, b.collect()))


@pytest.fixture
def tasks(spark, small_dir, monkeypatch) -> int:
    """Tasks for the small pixel table when each may hold 300 rows."""
    monkeypatch.setattr(imagery, "MASKED_ROWS_PER_TASK", 300, raising=False)
    return -(-Tables(spark, small_dir).pixels.count() // 300)


def test_scenes_are_masked_in_bounded_tasks(spark, small_dir, tasks):
    text = plan(jobs.preprocess_scenes(spark, small_dir, write=False))
    # Pixels, cloud probabilities, both sides of the shadow step and the shadows it finds.
    assert len(re.findall(rf", {tasks}\), REPARTITION_BY_NUM", text)) == 5
    # No task collects the bands of its rows in a hash table.
    assert "first(b11" not in text


def test_number_of_tasks_changes_no_masked_row(spark, odd_dir):
    t = Tables(spark, odd_dir)
    tables = t.pixels, t.scenes, t.cloud_prob
    assert same_rows(raster.preprocess(*tables, tasks=7), raster.preprocess(*tables))


def test_copies_with_null_keys_count_once(spark):
    rows = [("s", 1, 5), ("s", 1, 5), ("s", None, 6), ("s", None, 6), (None, 1, None), (None, 1, None), ("t", 1, 7)]
    df = spark.createDataFrame(rows, "scene_id string, x int, v int")
    assert same_rows(imagery.sorted_without_copies(df, ["scene_id", "x"], 3), df.dropDuplicates(["scene_id", "x"]))
    assert imagery.sorted_without_copies(df.limit(0), ["scene_id", "x"], 3).count() == 0


def test_mask_statistics_deal_no_bands(spark, small_dir, tasks):
    out = jobs.preprocess_stats(spark, small_dir, write=False)
    text = plan(out)
    assert len(re.findall(rf", {tasks}\), REPARTITION_BY_NUM", text)) == 6 and "first(b11" not in text
    t = Tables(spark, small_dir)
    masked = raster.preprocess(t.pixels, t.scenes, t.cloud_prob)
    assert out.first()["clear_pixels_after"] == masked.where("clear").count()


def test_incomplete_pixels_are_not_valid(spark, tmp_path):
    # Made-up rows: a repeated pixel, one without b11 and one of a scene that isn't listed.
    bands = ", ".join(f"{b} int" for b in BANDS)
    full, gap = [3000] * 10, [3000] * 8 + [None, 3000]
    pixels = [("a", DAY, 1, 1, *full), ("a", DAY, 1, 1, *full), ("a", DAY, 2, 1, *gap), ("b", DAY, 1, 1, *full)]
    scenes = [("a", "L2A", DAY, 5.0, None, None), ("c", "L2A", DAY, 5.0, None, None)]
    for name, rows, columns in (
        ("pixels", pixels, f"scene_id string, date date, x int, y int, {bands}"),
        ("scenes", scenes, "scene_id string, product string, date date, cloud_pct double, sun_azimuth double, sun_zenith double"),
        ("cloud_prob", [("a", DAY, 1, 1, 5), ("a", DAY, 2, 1, 5)], "scene_id string, date date, x int, y int, probability int"),
    ):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert tuple(jobs.preprocess_stats(spark, str(tmp_path), write=False).first()) == (2, 1, 1, 50.0, 1, 2)


def test_clouds_elsewhere_shade_the_given_cells(spark, odd_dir):
    t = Tables(spark, odd_dir)
    tables = t.pixels, t.scenes, t.cloud_prob
    cells = t.pixels.where("(x + y) % 3 = 0").select("x", "y").distinct()
    want = raster.preprocess(*tables).where("(x + y) % 3 = 0")
    assert same_rows(raster.preprocess(*tables, tasks=7, cells=cells), want) and want.where("shadow").count() > 0


def test_grove_run_leaves_pixels_where_they_are_read(spark, small_dir, monkeypatch):
    """Pixel rows aren't shuffled to find out which lie in groves, nor once more for their zones."""
    plans = []

    def reduced(pixels, scenes, cells, *args, **options):
        out = reduce(pixels, scenes, cells, *args, **options)
        plans.extend([plan(pixels), plan(out)])
        return out

    reduce = imagery.zonal_index_series
    monkeypatch.setattr(imagery, "zonal_index_series", reduced)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        series.grove_season_run(spark, small_dir)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    masked, zonal = plans
    assert not re.search(r"hashpartitioning\(x#\d+, y#\d+, \d+\)", masked)
    assert zonal.count("REPARTITION_BY_NUM") == masked.count("REPARTITION_BY_NUM")


def test_pixels_without_copies_give_the_same_series(spark, small_dir):
    t = Tables(spark, small_dir)
    pixels, cells = t.pixels.dropDuplicates(["scene_id", "x", "y"]), geometry.zone_cells(t.zones)
    a, b = (imagery.zonal_index_series(pixels, t.scenes, cells, ["NDVI"], "max", tasks=5, copies=c) for c in (True, False))
    assert same_rows(a, b) and a.count() > 0
