"""CSV files written and read with Spark.

``read_by_header`` reads many CSV files whose headers differ (extra,
missing or reordered columns) and aligns their fields by column name: files
with the same first line are read together, and every row becomes a
``map<name, text>``. The driver sees header lines and file names only.

``write_with_preamble`` / ``read_with_preamble`` handle CSV files that
start with ``# key: value`` lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, header``: the first line of every file under ``path``.

    Lines of a file's first block keep their order within a task, so the
    smallest running number marks the first one.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .where((F.col("_metadata.file_block_start") == 0) & (F.length(F.trim("value")) > 0))
        .select(F.col("_metadata.file_path").alias("file_path"), "value", F.monotonically_increasing_id().alias("_n"))
    )
    return lines.groupBy("file_path").agg(F.min_by("value", "_n").alias("header"))


def read_by_header(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, fields map<string,string>`` for every data row of the CSV files under ``path``.

    Files are grouped by their first line and each group is read as CSV with
    these columns, so names may hold any characters and values may be quoted.
    Empty fields are null, missing trailing fields too. A file without rows
    gives none.
    """
    layouts: dict[str, list[str]] = {}
    for row in file_headers(spark, path).collect():
        layouts.setdefault(row["header"], []).append(unquote(row["file_path"]))
    parts = []
    for files in layouts.values():
        rows = spark.read.option("header", True).option("escape", '"').csv(sorted(files))
        named = [x for c in rows.columns for x in (F.lit(c.strip()), F.col("`" + c.replace("`", "``") + "`"))]
        parts.append(rows.select(F.col("_metadata.file_path").alias("file_path"), F.create_map(*named).alias("fields")))
    if not parts:
        return spark.createDataFrame([], "file_path string, fields map<string,string>")
    return reduce(DataFrame.unionByName, parts)


def typed_fields(fields: Column, columns: Mapping[str, str]) -> list[Column]:
    """Columns cast from a field map; a missing field is null."""
    return [F.element_at(fields, F.lit(n)).cast(t).alias(n) for n, t in columns.items()]


def write_with_preamble(df: DataFrame, path: str, preamble: Mapping[str, object], order_by: str) -> None:
    """One CSV file: ``# key: value`` lines, a header line, then rows ordered by ``order_by``.

    Rows are formatted with ``to_csv`` on the executors and written as text
    after a global sort, so the file order holds without gathering rows.
    """
    cols = df.columns
    pre = [f"# {k}: {v}" for k, v in preamble.items()] + [",".join(cols)]
    spark = df.sparkSession
    head = spark.createDataFrame([(i, line) for i, line in enumerate(pre)], "pos int, value string").select(
        F.lit(0).alias("part"), F.col("pos").cast("long").alias("pos"), F.lit(None).cast(df.schema[order_by].dataType).alias("k"), "value"
    )
    body = df.select(
        F.lit(1).alias("part"),
        F.lit(0).cast("long").alias("pos"),
        F.col(order_by).alias("k"),
        F.to_csv(F.struct(*[F.col(c) for c in cols])).alias("value"),
    )
    head.unionByName(body).orderBy("part", "pos", "k").select("value").coalesce(1).write.text(path)


def read_with_preamble(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, preamble)``: the CSV rows (``#`` lines skipped) and the ``key, value`` preamble pairs."""
    rows = spark.read.option("header", True).option("comment", "#").schema(schema).csv(path)
    text = spark.read.text(path).where(F.col("value").startswith("#"))
    kv = F.regexp_extract("value", r"^#\s*([^:]+):\s*(.*)$", 1), F.regexp_extract("value", r"^#\s*([^:]+):\s*(.*)$", 2)
    pre = text.select(kv[0].alias("key"), kv[1].alias("value"))
    return rows, pre
