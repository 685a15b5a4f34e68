"""Nearest neighbours by cosine with a forest of hash prefixes.

Every tree gives each vector a string of 64 bits, the sides of 64 random
hyperplanes on which it lies, and keeps the strings in a sorted array. A query
descends each tree to the vectors that share its longest prefix. All trees then
ascend together, one bit at a time, until enough candidates are found; these are
ranked by their exact cosine.

The rows are dealt into shards, each with a forest of its own, and the queries
into blocks. Every block meets every shard, and the best of all shards stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


class PrefixForest:
    """Sorted arrays of 64-bit hash strings, one for each tree, over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.planes = np.random.default_rng(seed).standard_normal((trees, 64, vectors.shape[1]))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ p.T > 0) * weights).sum(axis=1, dtype=np.uint64) for p in self.planes])

    def candidates(self, asked: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, given by its strings, the rows with the longest common prefixes: at least ``enough`` if there are so many."""
        mask = np.array([(1 << k) - 1 for k in range(65)], np.uint64)
        for a in range(0, asked.shape[1], 128):
            # Where the strings that agree in all but the last 0, 1, 2, ... bits begin and end in each tree.
            low = asked[:, a : a + 128, None] & ~mask
            begin = np.stack([np.searchsorted(s, x, "left") for s, x in zip(self.sorted, low)])
            end = np.stack([np.searchsorted(s, x, "right") for s, x in zip(self.sorted, low | mask)])
            first = ((end - begin).sum(axis=0) >= enough).argmax(axis=1)
            for q, level in enumerate(first):
                for k in range(level if enough <= self.order.shape[1] else 64, 65):
                    found = np.unique(np.concatenate([o[b:e] for o, b, e in zip(self.order, begin[:, q, k], end[:, q, k])]))
                    if len(found) >= enough:
                        break
                yield found


def _search(k: int, trees: int, part: float, least: int, seed: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            rows = rows.sort_values("vec_id", kind="stable")
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float)
            asked = np.stack(queries["vector"].to_numpy()).astype(float)
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            forest = PrefixForest(vectors / norms[:, None], trees, seed)
            strings = forest.strings(asked / np.sqrt((asked * asked).sum(axis=1))[:, None])
            enough = max(least, int(part * len(ids)))
            for query, vector, near in zip(queries["vec_id"], asked, forest.candidates(strings, enough)):
                near = near[ids[near] != query]
                scores = (vectors[near] * vector).sum(axis=1) / (norms[near] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[near], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})

    return search


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    trees: int = 64,
    part: float = 0.4,
    least: int = 1000,
    shard_rows: int = 4096,
    query_rows: int = 4096,
    seed: int = 11,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for each query row: query_id, rank from 1, vec_id and score, the cosine.

    In each shard a query looks at the rows with the longest common prefixes,
    at least ``part`` of the shard and ``least`` rows. Equal scores rank by
    smaller vec_id. Vectors that are null, zero, of another length than most,
    or that hold null or non-finite components take no part, nor do rows without
    an identifier; repeated rows count once.
    """
    numbers = F.col(vector).cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), numbers.alias("vector"), is_query.alias("asks")).where(fine & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked")).orderBy(F.desc("n"), "size").first()
    size, n, asked = sizes or (0, 0, 0)
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-asked // query_rows))
    rows = rows.where(F.size("vector") == size).dropDuplicates(["vec_id"])
    spread = F.xxhash64("vec_id")
    stored = rows.withColumn("shard", F.pmod(spread, F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asking = rows.where("asks").withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = (
        stored.select("shard", "block", "vec_id", "vector").groupBy("shard", "block")
        .cogroup(asking.select("shard", "block", "vec_id", "vector").groupBy("shard", "block"))
        .applyInPandas(_search(k, trees, part, least, seed), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
