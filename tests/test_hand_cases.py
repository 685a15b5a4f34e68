"""Hand-worked cases for the formulas and thresholds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from grovewatch.functions import spectral
from grovewatch.operators import patches
from grovewatch.plans.raster import tree_estimate

D0 = dt.date(2024, 4, 1)


def test_indices_of_one_pixel(spark):
    px = spark.createDataFrame([(500, 800, 600, 1200, 3000)], "b2 int, b3 int, b4 int, b5 int, b8 int")
    r = px.select(*[spectral.INDEX_FUNCTIONS[n](1.0).alias(n) for n in ("NDVI", "NDRE", "GNDVI", "GCVI", "EVI", "MSAVI2")]).first()
    assert r["NDVI"] == pytest.approx(0.666667, abs=1e-6)
    assert r["NDRE"] == pytest.approx(0.428571, abs=1e-6)
    assert r["GNDVI"] == pytest.approx(0.578947, abs=1e-6)
    assert r["GCVI"] == pytest.approx(2.75, abs=1e-9)
    assert r["EVI"] == pytest.approx(2.104525, abs=1e-6)
    assert r["MSAVI2"] == pytest.approx(0.799973, abs=1e-6)
    scaled = px.select(spectral.INDEX_FUNCTIONS["EVI"](10000.0).alias("e"), spectral.INDEX_FUNCTIONS["MSAVI2"](10000.0).alias("m")).first()
    assert scaled["e"] == pytest.approx(0.466926, abs=1e-6)
    assert scaled["m"] == pytest.approx(0.4, abs=1e-6)


def test_zero_denominator_gives_null(spark):
    px = spark.createDataFrame([(0, 0, 0, 0, 0)], "b2 int, b3 int, b4 int, b5 int, b8 int")
    r = px.select(spectral.INDEX_FUNCTIONS["NDVI"](1.0).alias("n"), spectral.INDEX_FUNCTIONS["GCVI"](1.0).alias("g")).first()
    assert r["n"] is None and r["g"] is None


def test_tree_count_cases(spark):
    df = spark.createDataFrame([(350,), (500,), (1000,), (0,)], "n long")
    count, conf = tree_estimate(F.col("n"), F.lit(10.0))
    got = {r["n"]: (r["c"], r["f"]) for r in df.select("n", count.alias("c"), conf.alias("f")).collect()}
    assert got[350] == (2800, "medium")
    assert got[500] == (3400, "low")
    assert got[1000] == (2800, "low")
    assert got[0] == (0, "low")


def test_patch_sieve_sizes(spark):
    nine = [(x, y) for x in range(3) for y in range(3)]
    ten = [(10 + x, y) for x in range(5) for y in range(2)]
    # Two patches of five that touch only at a corner form one patch of ten.
    a = [(20 + x, 0) for x in range(5)]
    b = [(25 + x, 1) for x in range(5)]
    cells = spark.createDataFrame(nine + ten + a + b, "x int, y int")
    got = {(r["x"], r["y"]): (r["patch_size"], r["kept"]) for r in patches.sieve(cells, 10, 8, tile=4).collect()}
    assert all(got[c] == (9, False) for c in nine)
    assert all(got[c] == (10, True) for c in ten)
    assert all(got[c] == (10, True) for c in a + b)


def test_patch_labels_ignore_tile_size(spark):
    import random

    rnd = random.Random(7)
    cells = sorted({(rnd.randrange(40), rnd.randrange(40)) for _ in range(700)})
    df = spark.createDataFrame(cells, "x int, y int")

    def groups(tile):
        lab = patches.label_patches(df, 8, tile).collect()
        by = {}
        for r in lab:
            by.setdefault(r["patch_id"], set()).add((r["x"], r["y"]))
        return sorted(sorted(g) for g in by.values())

    assert groups(5) == groups(64)


def test_period_spine_cuts_the_last_period(spark):
    from grovewatch.plans.raster import period_spine

    rows = spark.range(1).select(F.explode(period_spine("2023-04-01", "2023-04-25", 10)).alias("p")).select("p.*").collect()
    assert [(r[0].day, r[1].day) for r in rows] == [(1, 11), (11, 21), (21, 25)]
    empty = spark.range(1).select(F.size(period_spine("2023-04-25", "2023-04-01", 10))).first()[0]
    assert empty == 0


@pytest.mark.parametrize(
    "azimuth,expected",
    [
        (180.0, {(5, 5), (5, 4), (5, 3), (5, 2)}),
        (0.0, {(5, 5), (5, 6), (5, 7), (5, 8)}),
        (90.0, {(5, 5), (4, 5), (3, 5), (2, 5)}),
        (270.0, {(5, 5), (6, 5), (7, 5), (8, 5)}),
    ],
)
def test_shadow_falls_away_from_the_sun(spark, azimuth, expected):
    from grovewatch.operators.raster import shadow_cells

    scenes = spark.createDataFrame(
        [("S1", "L2A", azimuth, 1.0, 26.35, 39.88, 26.37, 39.9)],
        "scene_id string, product string, sun_azimuth double, sun_zenith double, "
        "lon_min double, lat_min double, lon_max double, lat_max double",
    )
    cloud = spark.createDataFrame([("S1", 5, 5, 90)], "scene_id string, x int, y int, probability int")
    dark = [("S1", x, y, 1000) for x in range(20) for y in range(20)]
    pixels = spark.createDataFrame(dark, "scene_id string, x int, y int, b8 int")
    got = {(r["x"], r["y"]) for r in shadow_cells(scenes, cloud, pixels).collect()}
    assert got == expected


def test_clear_flag_threshold(spark):
    from grovewatch.operators.raster import preprocess

    scenes = spark.createDataFrame(
        [("S1", "L2A", 10.0, None, None, 26.35, 39.88, 26.37, 39.9)],
        "scene_id string, product string, cloud_pct double, sun_azimuth double, sun_zenith double, "
        "lon_min double, lat_min double, lon_max double, lat_max double",
    )
    bands = ", ".join(f"{b} int" for b in ("b2", "b3", "b4", "b5", "b6", "b7", "b8", "b8a", "b11", "b12"))
    pixels = spark.createDataFrame(
        [("S1", D0, 1, 1, *([3000] * 10)), ("S1", D0, 2, 1, *([3000] * 10))],
        f"scene_id string, date date, x int, y int, {bands}",
    )
    cloud = spark.createDataFrame([("S1", 1, 1, 39), ("S1", 2, 1, 40)], "scene_id string, x int, y int, probability int")
    got = {r["x"]: (r["clear"], r["b8"]) for r in preprocess(pixels, scenes, cloud).collect()}
    assert got == {1: (True, 3000), 2: (False, None)}


def _history(spark):
    vals = [0.5, 0.5, 0.6, 0.7, 0.7, 0.41]
    rows = [(1, D0 + dt.timedelta(days=i), v) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "province_id long, date date, value double")


def test_add_indices_skips_unknown_names_and_keeps_existing_columns(spark):
    px = spark.createDataFrame([(500, 800, 600, 1200, 3000, 0.9)], "b2 int, b3 int, b4 int, b5 int, b8 int, ndvi double")
    with pytest.warns(UserWarning):
        out = spectral.add_indices(px, ["NDVI", "NDRE", "SAVI"])
    r = out.first()
    assert "savi" not in out.columns
    assert r["ndvi"] == 0.9
    assert r["ndre"] == pytest.approx(0.428571, abs=1e-6)
