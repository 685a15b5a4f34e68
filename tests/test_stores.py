"""Stored layouts, exact medians and names within names against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from grovewatch.operators import quantiles, raster, vector
from grovewatch.plans import raster as raster_jobs
from grovewatch.plans import series, stores
from grovewatch.sources import stores as layouts
from grovewatch.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def same_rows(a, b) -> bool:
    return sorted(map(str, a.select(*b.columns).collect())) == sorted(map(str, b.collect()))


def test_curve_keys_put_neighbours_together(spark):
    cells = [(0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (-1, -1), (2**30 - 1, -(2**30))]
    got = [r[0] for r in spark.createDataFrame(cells, "x int, y int").select(layouts.curve_key()).collect()]
    spread = lambda v: int("0" + "0".join(f"{v + 2**30:b}"), 2)
    assert got == [spread(x) | spread(y) << 1 for x, y in cells]
    assert [k - got[0] for k in got[:5]] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("side", [1, 20, 500])
def test_few_ranges_hold_all_cells(spark, side):
    draw = random.Random(side)
    cells = spark.createDataFrame([(draw.randrange(side), 7 - draw.randrange(side)) for _ in range(side)], "x int, y int")
    ranges = layouts.key_ranges(cells, 5)
    assert 1 <= len(ranges) <= 5 and ranges == sorted(ranges)
    assert all(any(a <= r[0] <= b for a, b in ranges) for r in cells.select(layouts.curve_key()).collect())
    assert layouts.key_ranges(cells.limit(0)) == []


def test_zone_is_read_by_ranges_of_keys(spark, small_dir):
    store = stores.store_cells(spark, small_dir)
    for zone in (1, 2, -5):
        got = stores.clip_from_store(spark, small_dir, zone, store)
        want = series.clip_to_zone(spark, small_dir, zone)
        assert same_rows(got, want)
        assert zone < 0 or re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(cell_key", plan(got))


def test_bucketed_tables_join_without_a_shuffle(spark, small_dir):
    store = stores.store_for_masking(spark, small_dir)
    t = Tables(spark, small_dir)
    pixels, clouds = (layouts.read_buckets(spark, f"{store}/{n}") for n in ("pixels", "cloud_prob"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = raster.cloud_prob_join(pixels, t.scenes, clouds, ["b8"])
        text = plan(joined)
        assert "SortMergeJoin" in text and text.count("Exchange hashpartitioning(scene_id") <= 1
        # The only exchanges belong to the list of scenes.
        assert not re.search(r"Exchange hashpartitioning\(scene_id#\d+, x#", text)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert same_rows(joined, raster_jobs.cloud_prob_join(spark, small_dir))
    masked = stores.masked_from_store(spark, small_dir, store=store).select("scene_id", "x", "y", "b4", "b8", "shadow", "clear")
    plain = raster.preprocess(t.pixels, t.scenes, t.cloud_prob, bands=["b4", "b8"]).select(*masked.columns)
    assert same_rows(masked, plain)


def test_medians_by_counting_equal_sorted_ones(spark):
    draw = random.Random(1)
    rows = [("same", 0.25)] * 51 + [("two", 1.0), ("two", 1e300), ("none", None), ("one", -0.5)]
    for g in range(12):
        # Some groups repeat few values, others hold very different sizes.
        values = [draw.choice([draw.random(), draw.randrange(4), 10.0 ** draw.randrange(-9, 9)]) for _ in range(draw.randrange(1, 400))]
        rows += [(f"g{g}", float(v)) for v in values]
    df = spark.createDataFrame(rows, "k string, v double")
    want = {r.k: r.m for r in df.where("v is not null").groupBy("k").agg(F.median("v").alias("m")).collect()}
    for gathered in (0, 50, 10**6):
        got = {r.k: r["median"] for r in quantiles.exact_median(df, ["k"], "v", gathered, bins=3).collect()}
        assert got == want


def test_crossing_edges_match_every_pair():
    draw = np.random.default_rng(5)

    def crosses(p):
        side = lambda o, u, v: (u[0] - o[0]) * (v[1] - o[1]) - (u[1] - o[1]) * (v[0] - o[0])
        for i in range(len(p) - 1):
            for j in range(i + 2, len(p) - 1):
                a, b, c, d = p[i], p[i + 1], p[j], p[j + 1]
                if side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0:
                    return True
        return False

    answers = []
    for _ in range(300):
        n = draw.integers(3, 40)
        turn = np.sort(draw.random(n)) * 2 * np.pi
        ring = np.stack([np.cos(turn), np.sin(turn)], 1) * (1 + draw.random((n, 1)) * draw.choice([0, 0.3, 3]))
        ring += draw.normal(0, draw.choice([0, 0.05]), ring.shape)
        ring = np.vstack([ring, ring[:1]])
        answers.append(crosses(ring))
        assert vector._segments_cross(ring) == answers[-1]
    assert 0 < sum(answers) < 300


def test_long_rings_take_seconds():
    turn = np.linspace(0, 2 * np.pi, 200_001)
    ring = np.stack([np.cos(turn), np.sin(turn)], 1) * (1 + 0.2 * np.sin(5000 * turn))[:, None]
    ring[-1] = ring[0]
    assert not vector._segments_cross(ring)
    ring[100_000] = [1.5, 0.01]
    assert vector._segments_cross(ring)
