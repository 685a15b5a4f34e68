"""Footprint counts and grove changes: hand-worked cases."""

from __future__ import annotations

import random
import time

from grovewatch.grid import DEFAULT_GRID as GRID
from grovewatch.operators import raster


def scene(name: str, x0: int, x1: int, y0: int, y1: int) -> tuple:
    """A scene over the cells x0..x1 and y0..y1."""
    lon, lat = (lambda x: GRID.lon0 + GRID.step * x), (lambda y: GRID.lat0 - GRID.step * y)
    return name, lon(x0 + 0.2), lon(x1 + 0.8), lat(y1 + 0.8), lat(y0 + 0.2)


SCENE = "scene_id string, lon_min double, lon_max double, lat_min double, lat_max double"


def test_scene_counts_match_every_footprint(spark):
    draw = random.Random(6)
    boxes = []
    for _ in range(40):
        x, y = draw.randrange(-30, 60), draw.randrange(-30, 60)
        boxes.append((x, x + draw.choice([0, 3, 7, 30, 64]), y, y + draw.choice([0, 3, 7, 30, 64])))
    boxes += boxes[:5] + [(0, 15, 0, 15)] * 3
    cells = [(x, y) for x in range(-40, 130, 3) for y in range(-40, 130, 7)]
    scenes = spark.createDataFrame([scene(str(i), *b) for i, b in enumerate(boxes)], SCENE)
    got = raster.scene_cover_counts(spark.createDataFrame(cells, "x int, y int"), scenes, tile=8).collect()
    assert {(r.x, r.y): r.n_scenes for r in got} == {
        (x, y): sum(a <= x <= b and c <= y <= d for a, b, c, d in boxes) for x, y in cells
    }


def test_large_footprints_make_no_rows_for_cells_without_pixels(spark):
    scenes = spark.createDataFrame([scene(str(i), i, 11_000 + i, 0, 11_000) for i in range(20)], SCENE)
    cells = spark.createDataFrame([(5, 5), (5_000, 5_000), (11_010, 3), (20_000, 1)], "x int, y int")
    began = time.time()
    got = raster.scene_cover_counts(cells, scenes).collect()
    assert {r.x: r.n_scenes for r in got} == {5: 6, 5_000: 20, 11_010: 10, 20_000: 0}
    assert time.time() - began < 30
