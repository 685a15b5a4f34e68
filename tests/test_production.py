"""Ground truth, oil labels, delivery audit, band formulas and season replacement: hand-worked cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grovewatch.functions.spectral import band_formula
from grovewatch.sources import csvfiles, geojson, versions
from grovewatch.streaming import ingest
from grovewatch.plans import files, load, production, scenes, series


def save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


STATISTICS = "province string, year int, production_tonnes double, area_harvested_ha double, yield_tonnes_per_ha double, source string, notes string"


def test_ground_truth_and_its_quarantine(spark, tmp_path):
    nan = float("nan")
    rows = [
        ("ÇAMLI ", 2020, 100.126, 10.0, 1.0, "stat_office", None),
        ("camli", 2020, 100.126, 10.0, 9.0, "stat_office", "again"),
        ("Camlı", 2021, 100.0, 0.0, 1.0, "stat_office", None),
        ("Camlı", 2022, nan, 5.0, 1.0, "stat_office", None),
        ("Camlı", 2023, 5.0, 1.0, 1.0, "coop_survey", None),
        ("Camlı", 2023, 6.0, 1.0, 1.0, "coop_survey", None),
        ("İzmir", 2020, 7.0, -1.0, 1.0, "stat_office", None),
        ("Twin", 2020, 7.0, 1.0, 1.0, "stat_office", None),
        ("Nowhere", 2020, None, 1.0, 1.0, "stat_office", None),
    ]
    registry = [(1, "Çamlı"), (2, "Izmir"), (3, "Twin"), (4, "TWIN")]
    folder = save(spark, tmp_path / "in", production=(rows, STATISTICS), zone_registry=(registry, "id long, name string"))
    for out in (str(tmp_path / "first"), str(tmp_path / "again")):
        got = {(r.province_id, r.year): tuple(r)[3:] for r in production.ground_truth_load(spark, folder, out).collect()}
        assert got == {
            (1, 2020): (Decimal("100.13"), Decimal("10.00"), Decimal("10.0126")),
            (1, 2021): (Decimal("100.00"), Decimal("0.00"), None),
            (2, 2020): (Decimal("7.00"), None, None),
        }
        reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
        assert reasons == ["conflict", "conflict", "no_production", "unknown_province", "unknown_province"]


def test_oil_labels_flag_low_years_of_long_records(spark, tmp_path):
    rows = [("A", 2015 + i, 100.0 if i else 50.0, None, None, "stat_office", None) for i in range(6)]
    rows += [("B", 2015 + i, 10.0, None, None, "stat_office", None) for i in range(5)]
    folder = save(
        spark, tmp_path, production=(rows, STATISTICS), zone_registry=([(1, "A"), (2, "B")], "id long, name string"), zones=([(1, " marmara"), (2, None)], "zone_id long, region string")
    )
    got = {(r.province_id, r.year): (r.oil_tonnes, r.likely_off_year) for r in production.oil_labels(spark, folder).collect()}
    assert got[1, 2015] == (7.5, True) and got[1, 2016] == (15.0, False) and got[2, 2015] == (2.0, None) and len(got) == 11


def test_delivery_audit_counts_missed_passes_and_cells(spark, tmp_path):
    day = lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d)
    at = lambda d: dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=d)
    catalogue = [(f"s{d}", "L2A", "T1", day(d), at(d), c) for d, c in ((0, 10.0), (20, 10.0), (35, 90.0))] + [("s0", "L2A", "T1", day(0), at(0), 10.0), ("x", "L1C", "T1", day(5), at(5), 1.0)]
    bands = [f"b{i}" for i in ("2", "3", "4", "5", "6", "7", "8", "8a", "11", "12")]
    cell = lambda s, x, v, d: (s, x, 0, *[v] * 10, at(d))
    pixels = [cell("s0", 0, 1, 1), cell("s0", 0, 1, 1), cell("s0", 1, None, 3), cell("s20", 0, 1, 21), cell("unknown", 9, 1, 0)]
    folder = save(
        spark, tmp_path, scenes=(catalogue, "scene_id string, product string, tile string, date date, ts timestamp, cloud_pct double"),
        pixels=(pixels, "scene_id string, x int, y int, " + ", ".join(f"{b} int" for b in bands) + ", ingested_at timestamp"), cloud_prob=([("s0",)], "scene_id string"),
    )
    got = {r.month.month: tuple(r)[2:] for r in scenes.delivery_audit(spark, folder).collect()}
    # January: days 5, 10, 15, 25 and 30 are missed; scene s20 lacks a cell and its cloud layer.
    assert got == {1: (2, 5, 1, 1, 1, 3.0), 2: (1, 0, 2, 0, 0, None)}


def test_band_formulas(spark):
    rows = spark.createDataFrame([(1, 8, 3), (2, None, 3), (3, 8, 0)], "k int, b8 int, b3 int")
    got = rows.select(band_formula("(NIR / GREEN) - 1 + -2 * 0.5", {"NIR": "b8", "GREEN": "b3"}).alias("v")).collect()
    assert got[0].v == pytest.approx(8 / 3 - 2) and got[1].v is None and got[2].v is None
    for bad, bands in (("NIR + X", {"NIR": "b8"}), ("NIR", {"NIR": "b99"}), ("f(NIR)", {"NIR": "b8"}), ("NIR ** 2", {"NIR": "b8"})):
        with pytest.raises(ValueError):
            band_formula(bad, bands)


def test_requested_ndvi_equals_the_zonal_series(spark, small_dir):
    with pytest.warns(UserWarning):
        got = series.index_request(spark, small_dir, ["xyz", "ndvi"])
    rows = {(r.zone_id, r.scene_id): r.value for r in got.where("index_name = 'NDVI'").collect()}
    want = {(r.zone_id, r.scene_id): r.value for r in series.zonal_series(spark, small_dir).where("index_name = 'NDVI'").collect()}
    assert rows == pytest.approx(want)
    assert {r[0] for r in got.select("index_name").distinct().collect()} == {"NDVI", "GCVI", "NDMI"}


def test_an_unknown_zone_is_an_error_that_names_the_known(spark, small_dir):
    with pytest.raises(ValueError, match="known are"):
        load.zone_retry(spark, small_dir, "no such zone")


def test_retry_replaces_one_zone_and_repeats_exactly(spark, small_dir, tmp_path):
    store = spark.read.parquet(f"{small_dir}/phenology_store.parquet")
    first = load.zone_retry(spark, small_dir, output=str(tmp_path / "a"))
    zone = spark.read.parquet(f"{small_dir}/zones.parquet").orderBy(F.desc("zone_id")).first()["zone_id"]
    again = load.zone_retry(spark, small_dir, output=str(tmp_path / "b")).collect()
    assert sorted(map(str, again)) == sorted(map(str, first.collect()))
    others = [c for c in load.PHENOLOGY_COLUMNS]
    kept = first.where(F.col("province_id") != zone).select(*others)
    assert sorted(str(tuple(r)) for r in kept.collect()) == sorted(str(tuple(r)) for r in store.where(F.col("province_id") != zone).select(*others).collect())


def test_retry_leaves_the_files_of_other_zones_alone(spark, small_dir, tmp_path):
    store = load.season_store(spark, small_dir, str(tmp_path / "store"))
    listed = lambda: {str(f): f.stat().st_mtime_ns for f in (tmp_path / "store").rglob("*.parquet") if "_log" not in f.parts}
    documents = lambda: {r.slug: r.value for r in versions.current_rows(spark, f"{store}/documents").collect()}
    before, old = listed(), documents()
    zone = spark.read.parquet(f"{small_dir}/zones.parquet").orderBy(F.desc("zone_id")).first()
    rows = load.zone_retry(spark, small_dir, store=store)
    assert rows.where(F.col("province_id") == zone["zone_id"]).count() > 0
    after, new = listed(), documents()
    assert before.items() <= after.items()
    added = {f for f in after if f not in before}
    assert added and all(f"part=p{zone['zone_id']}/" in f or "documents" in f for f in added)
    changed = {k for k in new if new[k] != old.get(k)}
    assert len(changed) == 1 and old.keys() <= new.keys()
    assert json.loads(new[changed.pop()])["province_name"] == zone["name"]


def test_documents_of_every_layout(spark, tmp_path):
    (tmp_path / "izmir_timeseries.json").write_text('{\n  "indices": {\n    "NDVI": {\n      "phenology": {"peak_date": "2023-06-01", "peak_value": 0.5}\n    }\n  }\n}\n', "utf-8")
    (tmp_path / "two_timeseries.json").write_text(
        '{"province": "Çam", "indices": {"NDVI": {"phenology_by_year": {"2021": {"peak_value": 0.4}}}}}\n{"province_name": "Taş", "indices": {"EVI": {"time_series": [{"date": "2020-01-02", "value": 1}]}}}\n', "utf-8"
    )
    values, seasons = files.read_series_documents(spark, str(tmp_path))
    assert sorted((r.province_name, r.index_name, r.year, r.peak_value) for r in seasons.collect()) == [("izmir", "NDVI", 2023, 0.5), ("Çam", "NDVI", 2021, 0.4)]
    assert [(r.province_name, r.date, r.value) for r in values.collect()] == [("Taş", dt.date(2020, 1, 2), 1.0)]


def test_late_deliveries_count_once_whatever_their_order(spark, tmp_path):
    """Three deliveries of made-up pixels, the last one 23 days late and with a repeated row."""
    scenes_ = spark.createDataFrame([(f"s{i}", "L2A", dt.date(2024, 5, 1), 5.0) for i in range(3)], "scene_id string, product string, date date, cloud_pct double")
    cells = spark.createDataFrame([(1, 0, 0), (2, 0, 0)], "zone_id long, x int, y int")
    source, table = str(tmp_path / "in"), str(tmp_path / "table")
    def deliver(scene, day):
        row = (scene, dt.date(2024, 5, 1), 0, 0, *[100, 100, 100, 100, 100, 100, 300, 100, 100, 100], dt.datetime(2024, 5, 1) + dt.timedelta(days=day))
        spark.createDataFrame([row, row], ingest.PIXEL_SCHEMA).write.mode("append").parquet(source)
    for scene, day in (("s0", 30), ("s1", 31), ("s2", 7), ("s0", 30)):
        deliver(scene, day)
        state = ingest.run_ingest(spark, source, scenes_, cells, table, str(tmp_path / "checkpoint"))
    assert {(r.zone_id, r.n_obs, r.ndvi_mean, r.last_ingested_at.day) for r in state.collect()} == {(1, 3, 0.5, 1), (2, 3, 0.5, 1)}


def test_csv_files_with_any_header_and_quoted_commas(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('year,temp max (°C),note\n2020,31.5,"hot, dry"\n2021,,\n', "utf-8")
    (tmp_path / "ç.csv").write_text("note,year\nwet,2022\n", "utf-8")
    got = sorted((r.fields["year"], r.fields.get("temp max (°C)"), r.fields["note"]) for r in csvfiles.read_by_header(spark, str(tmp_path)).collect())
    assert got == [("2020", "31.5", "hot, dry"), ("2021", None, None), ("2022", None, "wet")]


def test_one_collection_whatever_its_size(spark, tmp_path):
    shape = F.array(F.array(F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in ((0.0, 0.0), (1.0, 0.0), (1.0, 1.0))])))
    features = spark.range(60_000).select(geojson.feature_json(F.struct("id"), shape).alias("feature"))
    geojson.write_feature_collection(features, str(tmp_path / "one"))
    assert len(list((tmp_path / "one").glob("part-*"))) == 1
    assert geojson.read_features(spark, str(tmp_path / "one")).count() == 60_000
