"""Parquet table access.

Every table lives at ``<data_dir>/<name>.parquet``. Readers select only the
columns a job needs so Parquet column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "scenes",
    "pixels",
    "cloud_prob",
    "zones",
    "parcels",
    "production",
    "bearing_cycle",
    "weather_grid",
    "series_store",
    "phenology_store",
    "zone_registry",
)

BANDS = ("b2", "b3", "b4", "b5", "b6", "b7", "b8", "b8a", "b11", "b12")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Named access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
