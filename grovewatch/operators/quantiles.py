"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grovewatch.session import cut_lineage


def exact_median(rows: DataFrame, keys: Sequence[str], value: str, gathered: int = 100_000, bins: int = 1024) -> DataFrame:
    """``keys`` and ``median`` of the non-null values of a double column.

    Groups of at most ``gathered`` values are left to Spark's median, which holds
    a group's distinct values in one task. For larger ones the range that holds
    the middle value is cut into ``bins``, the values in each are counted, and the
    bin with the middle one is the next range, until it is a single value. Every
    pass counts before it shuffles, so no task ever holds a large group.
    """
    keys = list(keys)
    values = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    large = cut_lineage(sizes.where(F.col("n") > gathered))
    if large.isEmpty():
        return values.groupBy(*keys).agg(F.median("v").alias("median"))
    small = values.join(large.select(*keys), keys, "left_anti").groupBy(*keys).agg(F.median("v").alias("median"))

    # Read once for each pass.
    values = cut_lineage(values.join(large.select(*keys), keys, "left_semi"))
    middle = F.floor((F.col("n") - 1) / 2)
    found = large.withColumn("below", F.lit(0).cast("bigint"))
    while not (open_ := found.where("low < high")).isEmpty():
        inside = values.join(open_, keys).where(F.col("v").between(F.col("low"), F.col("high")))
        bin_ = F.least(F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * bins), F.lit(bins - 1))
        counts = inside.groupBy(*keys, "n", "below", bin_.alias("bin")).agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("low"), F.max("v").alias("high")
        )
        # At most one row for each bin.
        upto = F.col("below") + F.sum("c").over(Window.partitionBy(*keys).orderBy("bin"))
        hit = counts.withColumn("upto", upto).where((F.col("upto") > middle) & (F.col("upto") - F.col("c") <= middle))
        narrowed = hit.select(*keys, "n", "low", "high", (F.col("upto") - F.col("c")).alias("below"))
        found = cut_lineage(found.where("low = high").unionByName(narrowed))

    # With an even number of values the next one counts too.
    lower = found.select(*keys, "n", F.col("low").alias("lower"))
    after = values.join(lower, keys).groupBy(*keys, "n", "lower").agg(
        F.count_if(F.col("v") <= F.col("lower")).alias("upto"), F.min(F.when(F.col("v") > F.col("lower"), F.col("v"))).alias("next")
    )
    upper = F.when((F.col("n") % 2 == 1) | (F.col("upto") > F.floor(F.col("n") / 2)), F.col("lower")).otherwise(F.col("next"))
    return small.unionByName(after.select(*keys, (F.col("lower") * 0.5 + upper * 0.5).alias("median")))
