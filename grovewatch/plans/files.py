"""File exchange: report text, CSV with a preamble, production CSVs, series documents, KML parcels.

Writers format rows on the executors (``to_json``, ``to_csv``) and let
Spark write the files; readers use Spark's JSON, CSV and XML sources with
explicit schemas, so nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grovewatch.functions import text
from grovewatch.functions.register import crop_columns
from grovewatch.session import output_path
from grovewatch.sources import csvfiles, geojson
from grovewatch.sources.tables import Tables

SERIES_INDEX_COLUMNS = ("ndvi", "ndre", "evi", "gndvi", "msavi2")


# --- report text --------------------------------------------------------------


def report_text(registry: DataFrame, trees: str) -> DataFrame:
    """Display strings of register metrics: separators, fixed decimals, N/A for missing values; ``trees`` is the tree-count column."""
    score = F.concat(F.col("quality_score").cast("bigint").cast("string"), F.lit("/100"))
    return registry.select(
        F.col("id").cast("bigint").alias("id"),
        text.fixed_with_separators(F.col("area_ha").cast("double"), 2).alias("area_text"),
        text.fixed_with_separators(F.col(trees).cast("bigint"), 0).alias("trees_text"),
        F.when(F.col("quality_score").isNull(), F.lit("N/A")).otherwise(score).alias("score_text"),
    )


def report_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display strings for every register row."""
    registry = Tables(spark, data_dir).zone_registry
    return report_text(registry, crop_columns(registry)[1])


# --- CSV with a preamble ---------------------------------------------------------


def csv_with_preamble(spark: SparkSession, data_dir: str, province_id: int = 1) -> DataFrame:
    """Write one zone's NDVI series as CSV with a ``# key: value`` preamble and read it back.

    The preamble carries the zone id and the row count; reading checks both
    against what was written. One zone's series is a few thousand rows, so
    the single output file is written by one task.
    """
    t = Tables(spark, data_dir)
    rows = t.series_store.where(
        (F.col("province_id") == province_id) & F.col("ndvi").isNotNull()
    ).select("date", F.col("ndvi").cast("double").alias("value"))
    n = rows.count()
    path = output_path(spark, "series_csv")
    csvfiles.write_with_preamble(rows, path, {"province_id": province_id, "rows": n}, "date")
    back, pre = csvfiles.read_with_preamble(spark, path, "date date, value double")
    meta = {r["key"]: r["value"] for r in pre.collect()}
    if meta.get("province_id") != str(province_id) or meta.get("rows") != str(n):
        raise RuntimeError(f"preamble read back as {meta}")
    return back


# --- production CSVs --------------------------------------------------------------


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header line; text is written exactly, leading and trailing blanks kept."""
    df.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)


def read_production_csv(spark: SparkSession, path: str) -> DataFrame:
    """``province, year, production_tonnes`` from production CSV files.

    Without a ``production_tonnes`` column, the first column whose name
    contains ``production`` is used. Province text is kept as written.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = raw.columns
    if "production_tonnes" in cols:
        prod = "production_tonnes"
    else:
        found = [c for c in cols if "production" in c.lower()]
        if not found:
            raise ValueError(f"no production column among {cols}")
        prod = found[0]
    return raw.select(
        F.col("province").alias("province"),
        F.col("year").cast("int").alias("year"),
        F.col(f"`{prod}`").cast("double").alias("production_tonnes"),
    )


# --- series documents -------------------------------------------------------------


RECORD = T.StructType(
    [
        T.StructField("greenup_date", T.StringType()),
        T.StructField("peak_date", T.StringType()),
        T.StructField("peak_value", T.DoubleType()),
        T.StructField("senescence_date", T.StringType()),
        T.StructField("season_length_days", T.IntegerType()),
        T.StructField("integral_auc", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
    ]
)
POINT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("value_smoothed", T.DoubleType()),
    ]
)
DOC = T.StructType(
    [
        T.StructField("province_id", T.LongType()),
        T.StructField("province_name", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField(
            "indices",
            T.MapType(
                T.StringType(),
                T.StructType(
                    [
                        T.StructField("time_series", T.ArrayType(POINT)),
                        T.StructField("phenology_by_year", T.MapType(T.StringType(), RECORD)),
                        T.StructField("phenology", RECORD),
                    ]
                ),
            ),
        ),
    ]
)


def iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def season_record() -> Column:
    """The season columns as a document stores them: ISO dates and plain numbers."""
    return F.struct(
        iso(F.col("greenup_date")).alias("greenup_date"),
        iso(F.col("peak_date")).alias("peak_date"),
        F.col("peak_value").cast("double").alias("peak_value"),
        iso(F.col("senescence_date")).alias("senescence_date"),
        F.col("season_length_days").cast("int").alias("season_length_days"),
        F.col("integral_auc").cast("double").alias("integral_auc"),
        F.col("min_value").cast("double").alias("min_value"),
        F.col("max_value").cast("double").alias("max_value"),
    )


def series_documents(
    series_long: DataFrame, seasons: DataFrame, zones: DataFrame, stats: DataFrame | None = None
) -> DataFrame:
    """One nested document per zone: ``slug, value`` with the document as JSON text.

    ``series_long``: ``province_id, index_name, date, value, value_smoothed``;
    ``seasons``: ``province_id, index_name, year`` and the season record;
    ``zones``: ``province_id, province_name``; optional ``stats``:
    ``province_id, index_name`` and stat columns, stored per index. Each
    zone's series becomes one array, sorted by date (a zone's series spans
    days, so its size is bounded by the period, not by the pixel data); a
    document holds one zone only.
    """
    ts = series_long.groupBy("province_id", "index_name").agg(
        F.sort_array(F.collect_list(F.struct(iso(F.col("date")).alias("date"), "value", "value_smoothed"))).alias(
            "time_series"
        )
    )
    ph = seasons.groupBy("province_id", "index_name").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("year").cast("string"), season_record()))).alias("phenology_by_year")
    )
    per_index = ts.join(ph, ["province_id", "index_name"], "full_outer")
    parts = ["time_series", "phenology_by_year"]
    if stats is not None:
        stat_cols = [c for c in stats.columns if c not in ("province_id", "index_name")]
        per_index = per_index.join(
            stats.select("province_id", "index_name", F.struct(*stat_cols).alias("stats")),
            ["province_id", "index_name"],
            "left",
        )
        parts.append("stats")
    docs = per_index.groupBy("province_id").agg(
        F.map_from_entries(F.collect_list(F.struct("index_name", F.struct(*parts)))).alias("indices")
    )
    docs = docs.join(zones, "province_id")
    return docs.select(
        text.zone_slug(F.col("province_name")).alias("slug"),
        F.to_json(F.struct("province_id", "province_name", "indices")).alias("value"),
    )


def season_documents(series_long: DataFrame, records: DataFrame, zones: DataFrame) -> DataFrame:
    """One document per zone with each index's daily series and its whole-series season record.

    ``series_long``: ``province_id, index_name, date, value, value_smoothed``;
    ``records``: ``province_id, index_name`` and the season record;
    ``zones``: ``province_id, province_name``. Returns ``slug, value``.
    """
    ts = series_long.groupBy("province_id", "index_name").agg(
        F.sort_array(F.collect_list(F.struct(iso(F.col("date")).alias("date"), "value", "value_smoothed"))).alias(
            "time_series"
        )
    )
    rec = records.select(
        "province_id",
        "index_name",
        season_record().alias("phenology"),
    )
    per_index = ts.join(rec, ["province_id", "index_name"], "left")
    docs = per_index.groupBy("province_id").agg(
        F.map_from_entries(F.collect_list(F.struct("index_name", F.struct("time_series", "phenology")))).alias("indices")
    ).join(zones, "province_id")
    return docs.select(
        text.zone_slug(F.col("province_name")).alias("slug"),
        F.to_json(F.struct(F.col("province_name").alias("province"), "province_id", "indices")).alias("value"),
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per zone and index of every document under ``path``: ``province_id, province_name, index_name, doc``.

    Documents may be indented or on one line, several in one file. The name is
    the document's, else that of the file or folder up to ``_timeseries.json``.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    # A new document begins where a line begins with a brace; inner ones are indented.
    each = raw.select(F.col("_metadata.file_path").alias("_path"), F.explode(F.split(F.trim("value"), r"\n(?=\{)")).alias("value"))
    whole, slug = (F.regexp_extract("_path", x, 1) for x in (r"([^/=]+)_timeseries\.json", r"slug=([^/]+)/"))
    stem = F.regexp_extract("_path", r"([^/]+?)(?:\.[^./]*)?$", 1)
    named = F.url_decode(F.coalesce(F.nullif(whole, F.lit("")), F.nullif(slug, F.lit("")), stem))
    parsed = each.select(named.alias("_name"), F.from_json("value", DOC).alias("d"))
    return parsed.select("d.province_id", F.coalesce("d.province_name", "d.province", "_name").alias("province_name"), F.explode("d.indices").alias("index_name", "doc"))


def season_rows(documents: DataFrame) -> DataFrame:
    """Season records of ``read_documents`` in both layouts: yearly with a record for each year, single with one."""
    keys = ["province_id", "province_name", "index_name"]
    yearly = documents.select(F.lit("yearly").alias("layout"), *keys, F.explode("doc.phenology_by_year").alias("_year", "r"))
    single = documents.where(F.col("doc.phenology").isNotNull()).select(
        F.lit("single").alias("layout"), *keys, F.left("doc.phenology.peak_date", F.lit(4)).alias("_year"), F.col("doc.phenology").alias("r")
    )
    dates = [F.to_date(f"r.{c}").alias(c) for c in ("greenup_date", "peak_date")]
    rest = ["r.season_length_days", "r.integral_auc", "r.min_value", "r.max_value"]
    return yearly.unionByName(single).select(
        "layout", *keys, F.col("_year").cast("int").alias("year"), *dates, "r.peak_value", F.to_date("r.senescence_date").alias("senescence_date"), *rest
    )


def read_season_records(spark: SparkSession, path: str) -> DataFrame:
    """Every season record of the documents under ``path``, equal ones of different documents too."""
    return season_rows(read_documents(spark, path)).drop("province_id")


def read_series_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(series, seasons)`` flattened from every document under ``path``.

    series: ``province_id, province_name, index_name, date, value, value_smoothed``;
    seasons: one row per zone, index and year.
    """
    documents = read_documents(spark, path)
    series = documents.select("province_id", "province_name", "index_name", F.explode("doc.time_series").alias("p")).select(
        "province_id", "province_name", "index_name", F.to_date("p.date").alias("date"), "p.value", "p.value_smoothed"
    )
    return series, season_rows(documents).drop("layout")


def store_series_long(store: DataFrame) -> DataFrame:
    """Wide warehouse series to ``province_id, index_name, date, value, value_smoothed`` (non-null only)."""
    long = store.select(
        F.col("province_id").cast("bigint").alias("province_id"),
        "date",
        *[F.col(c).cast("double").alias(c.upper()) for c in SERIES_INDEX_COLUMNS],
    ).unpivot(["province_id", "date"], [c.upper() for c in SERIES_INDEX_COLUMNS], "index_name", "value")
    return long.where(F.col("value").isNotNull()).withColumn("value_smoothed", F.col("value"))


def series_doc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one series document per registered zone from the warehouse, then flatten them back."""
    t = Tables(spark, data_dir)
    zones = t.zone_registry.select(F.col("id").cast("bigint").alias("province_id"), F.col("name").alias("province_name"))
    seasons = t.phenology_store.withColumn("province_id", F.col("province_id").cast("bigint"))
    docs = series_documents(store_series_long(t.series_store), seasons, zones)
    path = output_path(spark, "series_documents")
    docs.write.partitionBy("slug").text(path)
    series, back_seasons = read_series_documents(spark, path)
    back_seasons.write.parquet(output_path(spark, "series_document_seasons"))
    return series.select("province_id", "index_name", "date", "value")


# --- KML parcels ---------------------------------------------------------------


def read_kml_parcels(spark: SparkSession, path: str) -> DataFrame:
    """Labelled parcels from KML placemarks.

    Keeps the first outer ring of each placemark's polygon, drops altitude,
    skips rings of fewer than 3 points, and parses properties from the
    ``k=v, k=v`` description. Name defaults to ``unknown`` and class to
    ``Unknown``.
    """
    schema = T.StructType(
        [
            T.StructField("_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField(
                "Polygon",
                T.StructType(
                    [
                        T.StructField(
                            "outerBoundaryIs",
                            T.StructType(
                                [T.StructField("LinearRing", T.StructType([T.StructField("coordinates", T.StringType())]))]
                            ),
                        )
                    ]
                ),
            ),
        ]
    )
    pm = spark.read.format("xml").option("rowTag", "Placemark").schema(schema).load(path)
    tokens = F.filter(F.split(F.trim(F.coalesce(F.col("Polygon.outerBoundaryIs.LinearRing.coordinates"), F.lit(""))), r"\s+"),
                      lambda s: s != "")
    ring = F.transform(
        tokens,
        lambda s: F.slice(F.transform(F.split(s, ","), lambda v: v.cast("double")), 1, 2),
    )
    props = text.parse_props(F.col("description"))
    out = pm.select(
        F.col("_id").cast("bigint").alias("parcel_id"),
        F.coalesce("name", F.lit("unknown")).alias("name"),
        props.alias("props"),
        ring.alias("ring"),
        F.size(tokens).cast("int").alias("n_points"),
    )
    return out.where(F.col("n_points") >= 3).select(
        "parcel_id", "name", text.props_class(F.col("props")).alias("class"), "props", "ring", "n_points"
    )


def parcels_geojson(parcels: DataFrame, path: str) -> None:
    """Parcels as one FeatureCollection with name and class properties."""
    feats = parcels.select(
        geojson.feature_json(F.struct("parcel_id", "name", "class"), F.array(F.array("ring"))).alias("feature"),
    )
    geojson.write_feature_collection(feats, path)


def kml_parcels_job(spark: SparkSession, kml_path: str) -> DataFrame:
    """Read KML parcels, write them as GeoJSON and the per-class counts; return the parcels."""
    parcels = read_kml_parcels(spark, kml_path)
    parcels_geojson(parcels, output_path(spark, "parcels_geojson"))
    parcels.groupBy("class").agg(F.count(F.lit(1)).alias("n")).write.parquet(output_path(spark, "parcel_class_counts"))
    return parcels.select("parcel_id", "name", "class", "props", "n_points")


def kml_coordinates(ring: Column) -> Column:
    """KML ``lon,lat[,alt]`` coordinate text of a ring."""
    return F.array_join(F.transform(ring, lambda p: F.array_join(F.transform(p, lambda v: v.cast("string")), ",")), " ")
