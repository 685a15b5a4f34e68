"""GeoJSON reading and writing with Spark.

A FeatureCollection file is read with ``multiLine`` JSON and exploded to
one row per feature. ``coordinates`` nest differently for Polygon and
MultiPolygon, so they are read as a JSON string and parsed by type with
``from_json``; other geometry types are skipped.

Writing builds each Feature with ``to_json`` on the executors and streams
them into one collection file.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-partition writer runs in Arrow batches on the executors; it is
# shipped by value so executors need only pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GEOM = "array<array<array<array<double>>>>"
POLY = "array<array<array<double>>>"


def feature_json(props: Column, geom: Column) -> Column:
    """A GeoJSON Feature as a JSON string: Polygon for one polygon, else MultiPolygon."""
    one = F.size(geom) == 1
    gtype = F.when(one, F.lit("Polygon")).otherwise(F.lit("MultiPolygon"))
    coords = F.when(one, F.to_json(F.element_at(geom, 1))).otherwise(F.to_json(geom))
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(props),
        F.lit(',"geometry":{"type":"'),
        gtype,
        F.lit('","coordinates":'),
        coords,
        F.lit("}}"),
    )


def _collection_lines(batches):
    """The lines of one FeatureCollection, a feature each; only one batch is held at a time."""
    import pandas as pd

    yield pd.DataFrame({"value": ['{"type":"FeatureCollection","features":[']})
    before = ""
    for batch in batches:
        if len(batch):
            lines = [before + batch["feature"].iloc[0], *("," + f for f in batch["feature"].iloc[1:])]
            before = ","
            yield pd.DataFrame({"value": lines})
    yield pd.DataFrame({"value": ["]}"]})


def write_feature_collection(features: DataFrame, path: str, files: int = 1) -> None:
    """Features (column ``feature``) as one FeatureCollection file, or as ``files`` of them.

    Features are streamed line by line in any order, so a writing task holds
    one batch whatever the size. Readers take a folder of several files as one
    collection.
    """
    # A shuffle, so that the features are still made by all tasks.
    parts = features.select("feature").repartition(files)
    parts.mapInPandas(_collection_lines, "value string").write.text(path)


def write_feature_collections(features: DataFrame, file_key: str, path: str) -> None:
    """One FeatureCollection text file per value of ``file_key`` (column ``feature``).

    Every file's features meet in one group, so use this for keys whose
    groups are bounded (one zone, one tile); use ``write_feature_collection``
    for a large set.
    """
    grouped = features.groupBy(file_key).agg(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.array_join(F.sort_array(F.collect_list("feature")), ","),
            F.lit("]}"),
        ).alias("value")
    )
    grouped.select(file_key, "value").write.partitionBy(file_key).text(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Polygon and MultiPolygon features of FeatureCollection or Feature files.

    Returns ``properties`` (a map of JSON strings), ``geom`` in the
    MultiPolygon layout and ``file_name``.
    """
    schema = T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField(
                "features",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                            T.StructField(
                                "geometry",
                                T.StructType(
                                    [
                                        T.StructField("type", T.StringType()),
                                        T.StructField("coordinates", T.StringType()),
                                    ]
                                ),
                            ),
                        ]
                    )
                ),
            ),
            T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
            T.StructField(
                "geometry",
                T.StructType(
                    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
                ),
            ),
        ]
    )
    raw = spark.read.schema(schema).option("multiLine", True).json(path).withColumn(
        "file_name", F.col("_metadata.file_name")
    )
    single = F.when(
        F.col("type") == "Feature",
        F.array(F.struct(F.col("properties").alias("properties"), F.col("geometry").alias("geometry"))),
    )
    feats = raw.select("file_name", F.explode(F.coalesce(F.col("features"), single)).alias("f"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    geom = F.when(gtype == "Polygon", F.array(F.from_json(coords, POLY))).when(
        gtype == "MultiPolygon", F.from_json(coords, GEOM)
    )
    return feats.where(gtype.isin("Polygon", "MultiPolygon")).select(
        F.col("f.properties").alias("properties"), geom.alias("geom"), "file_name"
    )


def write_patch_outlines(outlines: DataFrame, path: str) -> None:
    """Patch outlines as one FeatureCollection."""
    feats = outlines.select(
        feature_json(
            F.struct("patch_id", "n_cells", "n_holes"),
            F.array(F.transform("geometry", lambda r: F.concat(r, F.slice(r, 1, 1)))),
        ).alias("feature"),
    )
    write_feature_collection(feats, path)
