"""Warehouse loads: zone register, series and season upserts, metric updates.

The warehouse tables are Parquet snapshots. An upsert never rewrites the
table it reads: it computes the whole new table with set operations (anti
join + union, or a full outer join with ``coalesce``) and writes it to a
fresh folder under the shared output folder. Applying the same upsert to
its own result gives the same table again, so every load can be rerun.

Zones are matched to register ids by exact name (case, blanks and Unicode
as stored). Timestamps such as ``created_at`` and ``updated_at`` are an
``as_of`` argument; no job reads the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grovewatch.functions.register import crop_columns
from grovewatch.operators import health
from grovewatch.operators import series as series_ops
from grovewatch.plans import files, raster, series
from grovewatch.session import cut_lineage, output_path
from grovewatch.sources import versions
from grovewatch.sources.tables import Tables

AS_OF = "2024-11-01 00:00:00"
SERIES_COLUMNS = ("ndvi", "ndre", "evi", "gndvi", "msavi2")
PHENOLOGY_COLUMNS = (
    "province_id", "year", "index_name", "greenup_date", "peak_date", "senescence_date",
    "greenup_doy", "peak_doy", "senescence_doy", "season_length_days",
    "peak_value", "min_value", "max_value", "integral_auc",
)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` digits and store as DECIMAL; values that do not fit become NULL."""
    return F.round(c.cast("double"), scale).try_cast(f"decimal({precision},{scale})")


def _max_id(table: DataFrame) -> int:
    """Largest ``id`` of a table (0 when empty): one scalar for the driver."""
    return int(table.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).first()[0])


def _snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = output_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# --- schema evolution ----------------------------------------------------------

# Density and quality columns that a zone register may lack, with their types.
# Its columns for crop area and tree count are named after the crop.
REGISTER_METRIC_COLUMNS = (
    ("tree_count_confidence", "string"),
    ("coverage_pct", "decimal(5,2)"),
    ("density_last_updated", "date"),
    ("quality_score", "int"),
    ("quality_grade", "string"),
    ("quality_badge", "string"),
    ("quality_last_updated", "date"),
)


def add_missing_columns(df: DataFrame, columns=REGISTER_METRIC_COLUMNS) -> DataFrame:
    """Append each ``(name, type)`` column that ``df`` lacks as typed NULLs; existing columns stay as they are."""
    have = set(df.columns)
    extra = [F.lit(None).cast(t).alias(n) for n, t in columns if n not in have]
    return df.select("*", *extra) if extra else df


def schema_evolve(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The zone register with every density and quality column present, written as a new snapshot."""
    out = add_missing_columns(Tables(spark, data_dir).zone_registry)
    return _snapshot(spark, out, "zone_registry") if write else out


# --- zone register ----------------------------------------------------------


def register_zones(names: DataFrame, registry: DataFrame) -> DataFrame:
    """``name, id, is_new`` for every distinct name; new names get ids after the largest existing id.

    New ids follow code-point order of the new names. Only the new names
    (one per zone polygon, a small set) are ranked in a single window.
    """
    distinct = names.select("name").where(F.col("name").isNotNull()).distinct()
    old = registry.select("name", F.col("id").cast("bigint").alias("id"))
    top = _max_id(registry)
    new = distinct.join(old, "name", "left_anti")
    new = new.select(
        "name",
        (F.lit(top) + F.row_number().over(Window.orderBy("name"))).cast("bigint").alias("id"),
        F.lit(True).alias("is_new"),
    )
    known = distinct.join(old, "name").select("name", "id", F.lit(False).alias("is_new"))
    return known.unionByName(new)


def registry_with(registry: DataFrame, registered: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The register table with rows appended for newly registered names."""
    new = registered.where("is_new").select("id", "name")
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in registry.schema.fields if f.name not in ("id", "name", "updated_at")]
    rows = new.select(
        F.col("id").cast(registry.schema["id"].dataType).alias("id"),
        "name",
        *fill,
        F.lit(as_of).cast("timestamp").alias("updated_at"),
    )
    return registry.unionByName(rows.select(*registry.columns))


def zone_register(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Register zone names that are new; return every zone name with its register id."""
    t = Tables(spark, data_dir)
    registered = register_zones(t.zones, t.zone_registry)
    if write:
        registered = _snapshot(spark, registered, "zone_register_ids")
        _snapshot(spark, registry_with(t.zone_registry, registered), "zone_registry")
    return registered


def zone_ids(zones: DataFrame, registry: DataFrame) -> DataFrame:
    """``zone_id, province_id``: register id of each zone by exact name; unregistered zones drop out."""
    return zones.select("zone_id", "name").join(
        registry.select("name", F.col("id").cast("bigint").alias("province_id")), "name"
    ).select(F.col("zone_id").cast("bigint").alias("zone_id"), "province_id")


# --- series upsert -------------------------------------------------------------


def upsert_series(store: DataFrame, new_long: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Upsert ``province_id, date, index_name, value`` rows into the wide series table.

    Existing rows keep columns with no new value; new ``(province_id, date)``
    pairs become rows with the other columns null. New ids are derived from
    the key (above the largest existing id), so a rerun assigns the same ids.
    """
    names = [n.upper() for n in SERIES_COLUMNS]
    wide = (
        new_long.where(F.col("value").isNotNull() & F.col("index_name").isin(*names))
        .groupBy("province_id", "date")
        .pivot("index_name", names)
        .agg(F.first("value"))
    )
    wide = wide.select(
        "province_id", "date", *[to_decimal(F.col(n), 6, 4).alias(f"_n_{n.lower()}") for n in names]
    )
    old = store.select(
        F.col("province_id").cast("bigint").alias("province_id"), "date",
        *SERIES_COLUMNS, "cloud_free_pixels", "id", "created_at",
    )
    top = _max_id(store)
    merged = old.join(wide, ["province_id", "date"], "full_outer")
    is_new = F.col("id").isNull()
    new_id = F.lit(top + 1) + F.col("province_id") * F.lit(100000) + F.datediff("date", F.lit("1970-01-01"))
    return merged.select(
        "province_id",
        "date",
        *[F.coalesce(F.col(f"_n_{c}"), F.col(c)).cast("decimal(6,4)").alias(c) for c in SERIES_COLUMNS],
        "cloud_free_pixels",
        F.when(is_new, new_id).otherwise(F.col("id")).cast("bigint").alias("id"),
        F.when(is_new, F.lit(as_of).cast("timestamp")).otherwise(F.col("created_at")).alias("created_at"),
    )


def production_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production-run daily values keyed by register id: smoothed, else raw."""
    t = Tables(spark, data_dir)
    sm = series.season_zone_series(spark, data_dir, write=False)
    ids = zone_ids(t.zones, t.zone_registry)
    return sm.join(ids, "zone_id").select(
        "province_id", "date", "index_name", F.coalesce("value_smoothed", "value").alias("value")
    )


def series_upsert(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The wide series table after upserting the production run's smoothed series."""
    t = Tables(spark, data_dir)
    out = upsert_series(t.series_store, production_series_values(spark, data_dir))
    return _snapshot(spark, out, "series_store") if write else out


# --- phenology upsert ----------------------------------------------------------


def season_record_columns(records: DataFrame) -> DataFrame:
    """Season records in the warehouse layout: day-of-year columns filled, decimals rounded half up."""
    return records.select(
        F.col("province_id").cast("bigint").alias("province_id"),
        F.col("year").cast("int").alias("year"),
        "index_name",
        "greenup_date",
        "peak_date",
        "senescence_date",
        F.dayofyear("greenup_date").alias("greenup_doy"),
        F.dayofyear("peak_date").alias("peak_doy"),
        F.dayofyear("senescence_date").alias("senescence_doy"),
        F.col("season_length_days").cast("int").alias("season_length_days"),
        to_decimal(F.col("peak_value"), 6, 4).alias("peak_value"),
        to_decimal(F.col("min_value"), 6, 4).alias("min_value"),
        to_decimal(F.col("max_value"), 6, 4).alias("max_value"),
        to_decimal(F.col("integral_auc"), 10, 2).alias("integral_auc"),
    )


def upsert_phenology(store: DataFrame, new: DataFrame) -> DataFrame:
    """Replace stored seasons by new records whole (nulls included); keep the other old rows."""
    keys = ["province_id", "year", "index_name"]
    old = store.select(
        F.col("province_id").cast("bigint").alias("province_id"),
        F.col("year").cast("int").alias("year"),
        "index_name",
        *[F.col(c) for c in PHENOLOGY_COLUMNS[3:]],
    )
    fresh = new.where(F.col("peak_date").isNotNull()).select(*PHENOLOGY_COLUMNS)
    return old.join(fresh, keys, "left_anti").select(*PHENOLOGY_COLUMNS).unionByName(fresh)


def production_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rec = series.season_zone_records(spark, data_dir)
    ids = zone_ids(t.zones, t.zone_registry)
    return season_record_columns(rec.join(ids, "zone_id"))


def phenology_upsert(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The season table after upserting the production run's yearly records."""
    t = Tables(spark, data_dir)
    out = upsert_phenology(t.phenology_store, production_season_records(spark, data_dir))
    return _snapshot(spark, out, "phenology_store") if write else out


def season_store(spark: SparkSession, data_dir: str, output: str | None = None) -> str:
    """Write the stored seasons and a series document of every registered zone, each zone in files of its own.

    Returns the folder, ``output`` or a new one; it must not exist yet.
    """
    t, path = Tables(spark, data_dir), output or output_path(spark, "season_store")
    seasons = t.phenology_store.select(F.col("province_id").cast("bigint").alias("province_id"), *[F.col(c) for c in PHENOLOGY_COLUMNS[1:]])
    versions.replace_parts(seasons, f"{path}/seasons", "province_id")
    names = t.zone_registry.select(F.col("id").cast("bigint").alias("province_id"), F.col("name").alias("province_name"))
    docs = files.series_documents(files.store_series_long(t.series_store), seasons, names)
    versions.replace_parts(docs, f"{path}/documents", "slug")
    return path


def zone_retry(spark: SparkSession, data_dir: str, zone_name: str | None = None, store: str | None = None, output: str | None = None) -> DataFrame:
    """Rerun the production for one zone and put its season records and document in place of the stored ones.

    Without a name the zone registered last, of the largest id, is retried.
    ``store`` is the folder of a ``season_store``, of which only this zone's files
    are replaced; without one it is written first. Under ``output``, a folder
    that doesn't exist yet, the run leaves its own files and a ``retry_status``
    of success or failure. A run without records is a failure and replaces
    nothing. Returns the whole season table.
    """
    t = Tables(spark, data_dir)
    zones = t.zones.select("zone_id", "name") if zone_name is None else series.named_zone(t.zones, zone_name)
    zone = zones.orderBy(F.desc("zone_id")).first()
    store, base = store or season_store(spark, data_dir), output or output_path(spark, "zone_retry")
    daily = series.season_zone_series(spark, data_dir, zone_name=zone["name"], output=base)
    records = series_ops.phenology_by_year(daily.where(F.col("zone_id") == zone["zone_id"]), ["zone_id", "index_name"], tuple(range(2019, 2025)))
    new = cut_lineage(season_record_columns(records.where(F.col("peak_date").isNotNull()).withColumnRenamed("zone_id", "province_id")))
    outcome = [(zone["name"], "failure" if new.isEmpty() else "success")]
    spark.createDataFrame(outcome, "zone_name string, status string").write.parquet(f"{base}/retry_status")
    if not new.isEmpty():
        versions.replace_parts(new.select(*PHENOLOGY_COLUMNS), f"{store}/seasons", "province_id")
        versions.replace_parts(spark.read.text(f"{base}/documents").select("slug", "value"), f"{store}/documents", "slug")
    return versions.current_rows(spark, f"{store}/seasons").select(*PHENOLOGY_COLUMNS)


# --- scorecard and register metrics ----------------------------------------------


def latest_quality(phenology: DataFrame) -> DataFrame:
    """Quality score of each zone's latest stored NDVI season."""
    seasons = phenology.where(F.col("index_name") == "NDVI").select(
        "province_id", "year", "peak_value", "season_length_days", "greenup_date"
    )
    q = health.quality_scores(seasons)
    last = q.groupBy("province_id").agg(F.max("year").alias("year"))
    return q.join(last, ["province_id", "year"]).select(
        F.col("province_id").cast("bigint").alias("zone_id"),
        F.col("year").alias("quality_year"),
        F.col("total").alias("quality_score"),
        F.col("grade").alias("quality_grade"),
        F.col("badge").alias("quality_badge"),
    )


def zone_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: 2024 grove area and tree count with the latest NDVI quality score."""
    t = Tables(spark, data_dir)
    density = raster.density_summary(spark, data_dir).withColumn("zone_id", F.col("zone_id").cast("bigint"))
    quality = latest_quality(t.phenology_store)
    names = t.zones.select(F.col("zone_id").cast("bigint").alias("zone_id"), "name")
    card = density.join(quality, "zone_id", "full_outer")
    return card.join(names, "zone_id", "left").select(
        "zone_id", "name", "grove_ha", "tree_count", "confidence", "primary_metric", "primary_value",
        "quality_year", "quality_score", "quality_grade", "quality_badge",
    )


DENSITY_COLUMNS = ("area", "trees", "tree_count_confidence")
QUALITY_COLUMNS = ("quality_score", "quality_grade", "quality_badge")


def update_zone_metrics(
    registry: DataFrame,
    card: DataFrame,
    as_of: str = AS_OF,
    columns: tuple[str, ...] = DENSITY_COLUMNS + QUALITY_COLUMNS,
) -> DataFrame:
    """Overwrite metric ``columns`` of register rows matched by name; stamp ``updated_at``.

    ``area`` and ``trees`` stand for the register's crop columns.
    """
    c = card.select(
        "name",
        F.lit(True).alias("_hit"),
        F.col("grove_ha").alias("_area"),
        F.col("tree_count").alias("_trees"),
        F.col("confidence").alias("_conf"),
        F.col("quality_score").alias("_score"),
        F.col("quality_grade").alias("_grade"),
        (F.col("quality_badge") if "quality_badge" in card.columns else F.lit(None).cast("string")).alias("_badge"),
    ).where(F.col("name").isNotNull())
    out = registry.join(c, "name", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    schema = registry.schema

    def pick(col: str, new: str) -> Column:
        return F.when(hit, F.col(new).cast(schema[col].dataType)).otherwise(F.col(col)).alias(col)

    names = dict(zip(("area", "trees"), crop_columns(registry)))
    sources = {
        "area": "_area",
        "trees": "_trees",
        "tree_count_confidence": "_conf",
        "quality_score": "_score",
        "quality_grade": "_grade",
        "quality_badge": "_badge",
    }
    replaced = {names.get(c, c): pick(names.get(c, c), sources[c]) for c in columns if names.get(c, c) in schema.fieldNames()}
    stamp = F.lit(as_of).cast("timestamp")
    replaced["updated_at"] = F.when(hit, stamp).otherwise(F.col("updated_at")).alias("updated_at")
    for col, group in (("density_last_updated", DENSITY_COLUMNS), ("quality_last_updated", QUALITY_COLUMNS)):
        if col in schema.fieldNames() and any(c in columns for c in group):
            replaced[col] = F.when(hit, stamp.cast("date")).otherwise(F.col(col)).alias(col)
    return out.select(*[replaced.get(c, F.col(c)) for c in registry.columns])


def zone_metrics_update(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The register after overwriting matched zones' density and quality columns.

    Missing metric columns are added first, so the badge and the density
    and quality update dates are stamped as well.
    """
    t = Tables(spark, data_dir)
    out = update_zone_metrics(add_missing_columns(t.zone_registry), zone_scorecard(spark, data_dir))
    return _snapshot(spark, out, "zone_registry") if write else out


# --- the whole load -------------------------------------------------------------


def warehouse_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load zones, stored series and seasons, and density and quality metrics into a new warehouse snapshot.

    Steps: register new zone names; carry the stored daily series of
    registered zones; carry the stored seasons with their day-of-year,
    minimum and maximum columns filled where they can be derived; write the
    density and latest quality score of each zone into the register. The tables
    go to ``output``, a folder that doesn't exist yet. Returns the row
    count and location of each table written. Rerunning on the same inputs
    writes the same tables.
    """
    t = Tables(spark, data_dir)
    registry0 = add_missing_columns(t.zone_registry)
    registered = register_zones(t.zones, registry0)
    registry = registry_with(registry0, registered)
    known = registry.select(F.col("id").cast("bigint").alias("province_id"))
    store = t.series_store.withColumn("province_id", F.col("province_id").cast("bigint")).join(
        known, "province_id", "left_semi"
    )
    stored = t.phenology_store.withColumn("province_id", F.col("province_id").cast("bigint")).join(
        known, "province_id", "left_semi"
    )
    doy = {
        "greenup_doy": F.coalesce(F.col("greenup_doy"), F.dayofyear("greenup_date")).cast("int"),
        "peak_doy": F.coalesce(F.col("peak_doy"), F.dayofyear("peak_date")).cast("int"),
        "senescence_doy": F.coalesce(F.col("senescence_doy"), F.dayofyear("senescence_date")).cast("int"),
    }
    seasons = stored.select(*[doy[c].alias(c) if c in doy else F.col(c) for c in PHENOLOGY_COLUMNS])
    reg_out = update_zone_metrics(registry, zone_scorecard(spark, data_dir))
    base = output or output_path(spark, "warehouse")
    written = {}
    for name, df in (("zone_registry", reg_out), ("series_store", store), ("phenology_store", seasons)):
        path = f"{base}/{name}.parquet"
        df.write.parquet(path)
        written[name] = (path, spark.read.parquet(path))
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows", F.lit(path).alias("path"))
        for name, (path, df) in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
