"""Pixel tables laid out for the joins and filters of later jobs.

Cells along a curve: rows are sorted by a key that visits the grid in squares of
growing size (Z-order), so a zone is a few ranges of keys, and a reader skips all
other row groups.

Buckets: tables with one row per scene and cell are dealt by these keys once, when
they are written. Later joins, aggregations and removals of copies on them need
no shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_KEY = "cell_key"
#: Moves the grid so that no coordinate is negative.
ORIGIN = 1 << 30


def curve_key(x: str = "x", y: str = "y") -> Column:
    """Z-order key of a cell: the bits of x and y in turns; -2**30 <= x, y < 2**30."""

    def apart(v: Column) -> Column:
        v = v.cast("bigint") + ORIGIN
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
        return v

    return apart(F.col(x)).bitwiseOR(F.shiftleft(apart(F.col(y)), 1))


def key_ranges(cells: DataFrame, most: int = 32) -> list[tuple[int, int]]:
    """At most ``most`` ranges of keys that hold all ``cells``.

    Keys are first gathered as squares of a size at which the cells' bounding box
    has about a thousand; squares that follow each other are joined, and the
    smallest gaps are closed until few enough ranges are left.
    """
    box = cells.agg(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("side")).first()
    if box["side"] is None:
        return []
    level = max(0, (box["side"] // 32).bit_length())
    squares = sorted(r[0] for r in cells.select(F.shiftright(curve_key(), 2 * level)).distinct().collect())
    ranges = [[squares[0], squares[0]]]
    for s in squares[1:]:
        if s == ranges[-1][1] + 1:
            ranges[-1][1] = s
        else:
            ranges.append([s, s])
    while len(ranges) > most:
        k = min(range(1, len(ranges)), key=lambda i: ranges[i][0] - ranges[i - 1][1])
        ranges[k - 1 : k + 1] = [[ranges[k - 1][0], ranges[k][1]]]
    return [(a << 2 * level, ((b + 1) << 2 * level) - 1) for a, b in ranges]


def write_along_curve(rows: DataFrame, path: str) -> None:
    """Store rows with ``x`` and ``y`` in order of their cells' keys."""
    keyed = rows.withColumn(CELL_KEY, curve_key())
    # All dates of a busy cell may fill more than one file.
    keyed.repartitionByRange(CELL_KEY, *[c for c in ("date", "scene_id") if c in rows.columns]).sortWithinPartitions(CELL_KEY).write.parquet(path)


def read_cells(spark: SparkSession, path: str, cells: DataFrame) -> DataFrame:
    """The stored rows of the given distinct cells ``(x, y)``; only their ranges of keys are read."""
    rows = spark.read.parquet(path)
    ranges = key_ranges(cells)
    near = reduce(or_, [F.col(CELL_KEY).between(a, b) for a, b in ranges], F.lit(False))
    return rows.where(near).drop(CELL_KEY).join(cells.select("x", "y"), ["x", "y"], "left_semi").select(*[c for c in rows.columns if c != CELL_KEY])


def write_buckets(rows: DataFrame, path: str, keys: Sequence[str], buckets: int) -> None:
    """Store rows in ``buckets`` files dealt by ``keys`` and sorted by them, with what a reader needs to know."""
    spark, name = rows.sparkSession, f"buckets_{uuid.uuid4().hex}"
    rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", f"{path}/rows").saveAsTable(name)
    # The files stay; the name is only known to this session.
    spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.createDataFrame([(columns, list(keys), buckets)], "columns string, keys array<string>, buckets int").write.json(f"{path}/layout")


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """A table stored by ``write_buckets``; joins on its keys with tables of as many buckets need no shuffle."""
    layout = spark.read.json(f"{path}/layout").first()
    keys, name = ", ".join(f"`{k}`" for k in layout["keys"]), f"buckets_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({layout['columns']}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
        f"INTO {layout['buckets']} BUCKETS LOCATION '{path}/rows'"
    )
    return spark.table(name)
