"""A table kept in one set of files per part, such as a zone, whose parts are replaced one by one.

A new version of a part goes to a folder of its own, and a log entry written
afterwards makes it the current one. No other part's files are touched, nothing is
deleted, and a half-written version is never read. Writers take turns.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "version bigint, part string, attempt string"


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG).parquet(f"{path}/_log")
    except AnalysisException:
        return spark.createDataFrame([], LOG)


def _name(value: Column) -> Column:
    """The folder name of a part; the letter keeps numbers from being read back as such."""
    return F.concat(F.lit("p"), value.cast("string"))


def replace_parts(rows: DataFrame, path: str, part: str) -> None:
    """Make ``rows`` the current version of every part that occurs in them."""
    spark, attempt = rows.sparkSession, uuid.uuid4().hex
    version = (_log(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    keyed = rows.withColumns({"part": _name(F.col(part)), "attempt": F.lit(f"a{attempt}")})
    keyed.repartition("part").write.mode("append").partitionBy("attempt", "part").parquet(f"{path}/rows")
    written = spark.read.parquet(f"{path}/rows/attempt=a{attempt}").select("part").distinct()
    written.select(F.lit(version).cast("bigint").alias("version"), "part", F.lit(f"a{attempt}").alias("attempt")).write.mode("append").parquet(f"{path}/_log")


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every part; files of earlier versions are not read."""
    latest = _log(spark, path).groupBy("part").agg(F.max_by("attempt", "version").alias("attempt"))
    rows = spark.read.option("basePath", f"{path}/rows").parquet(f"{path}/rows")
    return rows.join(latest, ["part", "attempt"], "left_semi").drop("part", "attempt")
