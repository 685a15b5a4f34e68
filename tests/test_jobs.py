"""Jobs over small tables with results worked out by hand or by a plain search."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grovewatch.plans import files, vectors

ZONES = "zone_id long, geom array<array<array<array<double>>>>"


def test_simplified_zones(spark, tmp_path):
    # A rectangle with two needless vertices, one with a dent below the tolerance, and one too small to simplify.
    straight = [[26.0, 39.0], [26.05, 39.0], [26.1, 39.0], [26.1, 39.1], [26.0, 39.1], [26.0, 39.05]]
    dent = [[27.0, 39.0], [27.05, 39.0005], [27.1, 39.0], [27.1, 39.1], [27.0, 39.1], [27.0, 39.0]]
    tiny = [[26.0, 39.0], [26.0002, 39.0], [26.0002, 39.0002], [26.0, 39.0002]]
    spark.createDataFrame([(1, [[straight]]), (2, [[dent, tiny]])], ZONES).write.parquet(f"{tmp_path}/zones.parquet")
    got = {r.zone_id: r for r in vectors.simplify_zones(spark, str(tmp_path)).collect()}
    assert got[1].geom == [[[[26.0, 39.0], [26.1, 39.0], [26.1, 39.1], [26.0, 39.1], [26.0, 39.0]]]] and got[1].n_vertices == 5
    assert got[2].geom == [[[dent[0], *dent[2:]], [*tiny, tiny[0]]]] and got[2].n_vertices == 10


def test_report_strings(spark, tmp_path):
    rows = [(1, 1234567.891, 1500000, 87), (2, None, None, None), (3, 0.5, 0, 0)]
    spark.createDataFrame(rows, "id long, area_ha double, crop_tree_count int, quality_score int").withColumn("crop_area_ha", F.lit(1.0)).write.parquet(f"{tmp_path}/zone_registry.parquet")
    got = {r.id: tuple(r)[1:] for r in files.report_format(spark, str(tmp_path)).collect()}
    assert got == {1: ("1,234,567.89", "1,500,000", "87/100"), 2: ("N/A", "N/A", "N/A"), 3: ("0.50", "0", "0/100")}


def test_polygons_are_the_patches_of_the_stable_mask(spark, data_dir):
    cells = {(r.x, r.y) for r in vectors.stable_mask(spark, data_dir).where("mask = 1").collect()}
    sizes, edges = [], []
    while cells:
        todo, patch = [cells.pop()], set()
        while todo:
            x, y = todo.pop()
            patch.add((x, y))
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & cells
            cells -= near
            todo += near
        if len(patch) >= 10:
            sizes.append(len(patch))
            edges.append(sum((x + a, y + b) not in patch for x, y in patch for a, b in ((1, 0), (-1, 0), (0, 1), (0, -1))))
    got = vectors.polygonize(spark, data_dir).collect()
    assert sizes and sorted((r.n_cells, r.boundary_edges) for r in got) == sorted(zip(sizes, edges))
    assert all(r.area_ha == pytest.approx(r.n_cells * 0.01) for r in got)
