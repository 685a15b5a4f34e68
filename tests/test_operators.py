"""Weather matching, stratified split, warehouse upserts and file readers."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from grovewatch.plans import files, load
from grovewatch.sources import csvfiles


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# --- weather -------------------------------------------------------------------


# --- stratified split --------------------------------------------------------------


# --- warehouse upserts --------------------------------------------------------------


def _store(spark):
    rows = [
        (1, 10, dt.date(2024, 1, 1), 0.5, 0.3, None, None, None, 7, dt.datetime(2024, 1, 2)),
        (2, 10, dt.date(2024, 1, 2), 0.6, None, None, None, None, 8, dt.datetime(2024, 1, 3)),
    ]
    schema = (
        "id long, province_id long, date date, ndvi decimal(6,4), ndre decimal(6,4), evi decimal(6,4), "
        "gndvi decimal(6,4), msavi2 decimal(6,4), cloud_free_pixels int, created_at timestamp"
    )
    def dec(v):
        return None if v is None else decimal.Decimal(str(v))

    return spark.createDataFrame([(*r[:3], *[dec(v) for v in r[3:8]], *r[8:]) for r in rows], schema)


def test_series_upsert_keeps_old_columns_and_is_idempotent(spark):
    store = _store(spark)
    new = spark.createDataFrame(
        [(10, dt.date(2024, 1, 1), "NDVI", 0.71234), (10, dt.date(2024, 1, 3), "EVI", 0.12345), (10, dt.date(2024, 1, 2), "NDRE", None)],
        "province_id long, date date, index_name string, value double",
    )
    once = load.upsert_series(store, new)
    got = {r["date"]: r for r in once.collect()}
    assert float(got[dt.date(2024, 1, 1)]["ndvi"]) == pytest.approx(0.7123)
    assert float(got[dt.date(2024, 1, 1)]["ndre"]) == pytest.approx(0.3)
    assert float(got[dt.date(2024, 1, 3)]["evi"]) == pytest.approx(0.1235)
    assert got[dt.date(2024, 1, 2)]["ndre"] is None
    assert got[dt.date(2024, 1, 1)]["id"] == 1
    twice = load.upsert_series(once, new)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_phenology_upsert_replaces_whole_records(spark):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("province_id", "long"), ("year", "int"), ("index_name", "string"), ("greenup_date", "date"),
        ("peak_date", "date"), ("senescence_date", "date"), ("greenup_doy", "int"), ("peak_doy", "int"),
        ("senescence_doy", "int"), ("season_length_days", "int"), ("peak_value", "decimal(6,4)"),
        ("min_value", "decimal(6,4)"), ("max_value", "decimal(6,4)"), ("integral_auc", "decimal(10,2)"),
    ])
    d = dt.date
    old = spark.createDataFrame([
        (1, 2020, "NDVI", d(2020, 4, 1), d(2020, 6, 1), d(2020, 9, 1), None, 153, None, 153, None, None, None, None),
        (1, 2021, "NDVI", d(2021, 4, 1), d(2021, 6, 1), None, None, 152, None, None, None, None, None, None),
    ], cols)
    new = spark.createDataFrame([
        (1, 2020, "NDVI", d(2020, 4, 5), d(2020, 6, 5), None, 96, 157, None, None, None, None, None, None),
        (1, 2022, "NDVI", None, None, None, None, None, None, None, None, None, None, None),
    ], cols)
    out = {r["year"]: r for r in load.upsert_phenology(old, new).collect()}
    assert set(out) == {2020, 2021}
    assert out[2020]["senescence_date"] is None and out[2020]["peak_doy"] == 157
    assert out[2021]["peak_doy"] == 152


def test_register_assigns_ids_after_the_largest_in_name_order(spark):
    reg = spark.createDataFrame([(5, "Beta"), (9, "Alpha")], "id long, name string")
    zones = spark.createDataFrame([("Zeta",), ("Alpha",), ("Gamma",), ("Gamma",)], "name string")
    got = {r["name"]: (r["id"], r["is_new"]) for r in load.register_zones(zones, reg).collect()}
    assert got == {"Alpha": (9, False), "Gamma": (10, True), "Zeta": (11, True)}


# --- files -----------------------------------------------------------------------


def test_csv_preamble_round_trip(spark):
    rows = spark.createDataFrame([(dt.date(2024, 1, d), d / 10) for d in (3, 1, 2)], "date date, value double")
    path = f"{scratch()}/out"
    csvfiles.write_with_preamble(rows, path, {"province_id": 7, "rows": 3}, "date")
    back, pre = csvfiles.read_with_preamble(spark, path, "date date, value double")
    assert [r["date"].day for r in back.collect()] == [1, 2, 3]
    assert {r["key"]: r["value"] for r in pre.collect()} == {"province_id": "7", "rows": "3"}


def test_production_csv_finds_renamed_column(spark):
    # Made-up production rows; one province keeps a leading blank.
    df = spark.createDataFrame([(" Karıskar", 2020, 10.0), ("KARISKAR", 2021, None)], "province string, year int, total_production_t double")
    path = f"{scratch()}/prod"
    files.write_csv(df, path)
    got = sorted(files.read_production_csv(spark, path).collect(), key=lambda r: r["year"])
    assert got[0]["province"] == " Karıskar" and got[0]["production_tonnes"] == 10.0
    assert got[1]["production_tonnes"] is None


def test_kml_reader_skips_short_rings_and_parses_props(spark):
    # A made-up survey file: a polygon with altitude, a two-vertex ring and a point.
    kml = """<?xml version="1.0" encoding="UTF-8"?><kml><Document>
    <Placemark id="1"><name>P1</name><description>class=Orchard, plot = A, x=a=b, junk, class= Vineyard </description>
      <Polygon><outerBoundaryIs><LinearRing><coordinates>26.1,39.1,5 26.2,39.1,5 26.2,39.2,5 26.1,39.1,5</coordinates></LinearRing></outerBoundaryIs></Polygon></Placemark>
    <Placemark id="2"><Polygon><outerBoundaryIs><LinearRing><coordinates>26.1,39.1 26.2,39.1</coordinates></LinearRing></outerBoundaryIs></Polygon></Placemark>
    <Placemark id="3"><name>pt</name><Point><coordinates>26.1,39.1</coordinates></Point></Placemark>
    <Placemark id="4"><Polygon><outerBoundaryIs><LinearRing><coordinates>26.1,39.1 26.2,39.1 26.2,39.2</coordinates></LinearRing></outerBoundaryIs></Polygon></Placemark>
    </Document></kml>"""
    path = f"{scratch()}/survey.kml"
    with open(path, "w") as f:
        f.write(kml)
    got = {r["parcel_id"]: r for r in files.read_kml_parcels(spark, path).collect()}
    assert set(got) == {1, 4}
    p1 = got[1]
    assert p1["props"] == {"class": "Vineyard", "plot": "A", "x": "a=b"}
    assert p1["class"] == "Vineyard" and p1["n_points"] == 4
    assert p1["ring"][0] == [26.1, 39.1]
    assert got[4]["name"] == "unknown" and got[4]["class"] == "Unknown"


def test_series_documents_round_trip(spark):
    series = spark.createDataFrame(
        [(1, "NDVI", dt.date(2024, 1, 1), 0.5, 0.5), (1, "NDVI", dt.date(2024, 1, 2), 0.6, 0.55), (1, "EVI", dt.date(2024, 1, 1), 0.3, 0.3)],
        "province_id long, index_name string, date date, value double, value_smoothed double",
    )
    seasons = spark.createDataFrame(
        [(1, "NDVI", 2024, dt.date(2024, 4, 1), dt.date(2024, 6, 1), 0.8, None, None, 40.5, 0.1, 0.8)],
        "province_id long, index_name string, year int, greenup_date date, peak_date date, peak_value double, "
        "senescence_date date, season_length_days int, integral_auc double, min_value double, max_value double",
    )
    zones = spark.createDataFrame([(1, "Karıskar")], "province_id long, province_name string")
    path = f"{scratch()}/docs"
    files.series_documents(series, seasons, zones).write.partitionBy("slug").text(path)
    back, back_seasons = files.read_series_documents(spark, path)
    got = sorted((r["index_name"], r["date"], r["value"]) for r in back.collect())
    assert got == sorted((r["index_name"], r["date"], r["value"]) for r in series.collect())
    s = back_seasons.first()
    assert s["year"] == 2024 and s["peak_date"] == dt.date(2024, 6, 1) and s["senescence_date"] is None
    assert back.first()["province_name"] == "Karıskar"


def test_metric_update_stamps_matched_zones_only(spark):
    reg = load.add_missing_columns(
        spark.createDataFrame(
            [(1, "Alpha", None, None, dt.datetime(2024, 1, 1)), (2, "Beta", None, None, dt.datetime(2024, 1, 1))],
            "id long, name string, orchard_area_ha decimal(12,2), orchard_tree_count int, updated_at timestamp",
        )
    )
    card = spark.createDataFrame(
        [("Alpha", 12.5, 3400, "low", 88, "A-", "Excellent")],
        "name string, grove_ha double, tree_count long, confidence string, quality_score int, quality_grade string, quality_badge string",
    )
    got = {r["name"]: r for r in load.update_zone_metrics(reg, card, as_of="2024-11-01 00:00:00").collect()}
    a, b = got["Alpha"], got["Beta"]
    assert float(a["orchard_area_ha"]) == 12.5 and a["orchard_tree_count"] == 3400 and a["quality_badge"] == "Excellent"
    assert a["density_last_updated"] == dt.date(2024, 11, 1) and a["quality_last_updated"] == dt.date(2024, 11, 1)
    assert b["orchard_area_ha"] is None and b["updated_at"] == dt.datetime(2024, 1, 1)


def test_warehouse_load_reruns_to_the_same_tables(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    first = {r["table_name"]: r for r in load.warehouse_load(spark, sf).collect()}
    again = {r["table_name"]: r for r in load.warehouse_load(spark, sf).collect()}
    assert set(first) == {"zone_registry", "series_store", "phenology_store"}
    for name in first:
        a = spark.read.parquet(first[name]["path"]).collect()
        b = spark.read.parquet(again[name]["path"]).collect()
        assert first[name]["n_rows"] == len(a) == len(b)
        assert sorted(map(repr, a)) == sorted(map(repr, b))
    seasons = spark.read.parquet(first["phenology_store"]["path"])
    assert seasons.where(F.col("greenup_date").isNotNull() & F.col("greenup_doy").isNull()).count() == 0


def test_collection_stats_against_brute_force(spark, duck):
    from grovewatch.plans import scenes
    from grovewatch.plans.reference_sql import reference_sql

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sel = duck.execute(reference_sql("scene_scan")).fetchdf().sort_values(["ts", "scene_id"])
    got = scenes.collection_stats(spark, sf).first()
    assert got["n_scenes"] == len(sel)
    assert got["first_ts"].replace(tzinfo=None) == sel["ts"].min().to_pydatetime().replace(tzinfo=None)
    assert got["last_ts"].replace(tzinfo=None) == sel["ts"].max().to_pydatetime().replace(tzinfo=None)
    assert [e["scene_id"] for e in got["entries"]] == sel["scene_id"].tolist()[:1000]


def test_scorecard_has_one_row_per_zone_with_latest_quality(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    card = load.zone_scorecard(spark, sf)
    rows = card.collect()
    assert len(rows) == len({r["zone_id"] for r in rows})
    latest = {
        r["province_id"]: r["y"]
        for r in spark.read.parquet(f"{sf}/phenology_store.parquet").where("index_name = 'NDVI'")
        .groupBy("province_id").agg(F.max("year").alias("y")).collect()
    }
    for r in rows:
        if r["quality_year"] is not None:
            assert r["quality_year"] == latest[r["zone_id"]]
        if r["primary_metric"] == "tree_count":
            assert r["confidence"] in ("medium", "high")
