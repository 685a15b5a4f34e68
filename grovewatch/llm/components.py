"""Connected components of a link table by label propagation and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovewatch.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """node -> smallest node of its component, for undirected links (a, b).

    Each pass takes the smallest label among a node and its neighbours, then
    follows that label's own label, so the passes grow with the logarithm of
    the longest path. Every pass is written to the shared checkpoint folder.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    )
    labels = cut_lineage(both.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("label")))
    while True:
        seen = both.join(labels.select(F.col("node").alias("near"), "label"), "near").select("node", "label", F.lit(None).cast("long").alias("old"))
        own = labels.select("node", "label", F.col("label").alias("old"))
        lowest = seen.unionByName(own).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = cut_lineage(lowest.join(jump, "label", "left").select("node", F.least("label", "next").alias("label"), "old"))
        changed = moved.where(F.col("label") != F.col("old")).limit(1).count()
        labels = moved.select("node", "label")
        if not changed:
            return labels
