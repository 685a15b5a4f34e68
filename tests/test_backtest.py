"""Forecasts of past harvests: laws, leakage and quality."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from grovewatch.plans import backtest
from grovewatch.sources.tables import Tables

LABELS = "province_id long, year int, tonnes double, bearing string"


def harvests(seed: int) -> list[tuple]:
    """Made-up harvests: on-years bear twice as much as off-years."""
    draw = random.Random(seed)
    return [(z, y, 100.0 * z * (2 if y % 2 else 1) * math.exp(draw.gauss(0, 0.1)), "on" if y % 2 else "off") for z in range(1, 13) for y in range(2010, 2022)]


def test_later_harvests_never_change_a_forecast(spark):
    rows = harvests(1)
    cut = 2018
    changed = [(z, y, t * 50 if y >= cut else t, b) for z, y, t, b in rows if (z, y) != (3, 2020)]
    read = lambda r: {(x.province_id, x.year): (x.n_earlier, x.forecast_tonnes, x.ci_lower, x.ci_upper) for x in backtest.past_forecasts(spark.createDataFrame(r, LABELS)).collect() if x.year <= cut}
    before, after = read(rows), read(changed)
    assert before.keys() == after.keys() and len(before) == 12 * 5
    for k in before:
        assert after[k] == pytest.approx(before[k])
    assert {n for n, *_ in before.values()} == {4, 5, 6, 7, 8}


def test_bearing_years_and_intervals(spark):
    got = backtest.past_forecasts(spark.createDataFrame(harvests(2), LABELS)).collect()
    assert sum(abs(r.forecast_tonnes - r.actual_tonnes) / r.actual_tonnes for r in got) / len(got) < 0.12
    assert all(0 <= r.ci_lower <= r.forecast_tonnes <= r.ci_upper for r in got)
    assert 0.6 < sum(r.ci_lower <= r.actual_tonnes <= r.ci_upper for r in got) / len(got) < 0.98


def test_forecasts_beat_the_mean_of_earlier_harvests(spark, data_dir, tmp_path):
    out = str(tmp_path / "run")
    rows = backtest.yield_backtest(spark, data_dir, output=out)
    got = rows.collect()
    assert len(got) == rows.select("province_id", "year").distinct().count() > 0
    t = Tables(spark, data_dir)
    labels = backtest.ground_truth(t.production, t.zone_registry).where("source = 'stat_office' and production_tonnes > 0")
    known = {(r.province_id, r.year): float(r.production_tonnes) for r in labels.collect()}
    own, plain = [], []
    for r in got:
        earlier = [v for (z, y), v in known.items() if z == r.province_id and y < r.year]
        assert r.n_earlier == len(earlier) >= 4 and r.actual_tonnes == known[r.province_id, r.year]
        own.append(abs(r.forecast_tonnes - r.actual_tonnes) / r.actual_tonnes)
        plain.append(abs(sum(earlier) / len(earlier) - r.actual_tonnes) / r.actual_tonnes)
    assert sum(own) < sum(plain)
    report = {(r.scope, r.value): r for r in spark.read.parquet(f"{out}/report").collect()}
    assert report["overall", "all"].n == len(got) == sum(r.n for (s, _), r in report.items() if s == "year")
    if len(got) >= 50:
        assert 0.6 <= report["overall", "all"].coverage <= 0.98
    assert spark.read.parquet(f"{out}/forecasts").where(F.col("bearing").isNull()).isEmpty()
