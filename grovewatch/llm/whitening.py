"""Whitening of embeddings: rotated and scaled so that their covariance is the identity.

The centred rows form a distributed block matrix. Its transpose times itself is
the scatter matrix, which is as wide as a vector and is decomposed on the
driver; the block matrix times the whitening matrix projects every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grovewatch.session import cut_lineage


@dataclass
class Whitening:
    """``rows`` (vec_id, vector, whitened) and the fit: rows used, sums by dimension, eigenvalues and their total."""

    rows: DataFrame
    n: int
    sums: list[float]
    eigenvalues: list[float]
    variance: float
    identity_error: float


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with an ``index`` from 0 without gaps, as blocks need it."""
    low = F.lit((1 << 33) - 1)
    placed = cut_lineage(rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")
    # One row for each partition.
    counts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    joined = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    return joined.withColumn("index", F.col("start") + F.col("place").bitwiseAND(low)).drop("part", "start", "place")


def _scatter(blocks: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose times the matrix, with the row blocks multiplied in ``splits`` groups.

    PySpark's own multiply sends all row blocks to one task here; the number of
    splits is an argument of the Scala method only.
    """
    turned = blocks.transpose()
    product = turned._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 8, rows_per_block: int = 2048, vec_id: str = "vec_id", vector: str = "embedding") -> Whitening:
    """Project vectors on the first principal components, each scaled to unit variance.

    ``whitened`` holds one value for each component, by falling variance.
    Vectors that are null or hold null or non-finite components are dropped, as
    are those of another length than most. Repeated rows and rows without an
    identifier count like all others. Components whose variance is zero within
    rounding are left out, so equal vectors, a single one or none give no
    components. The covariance has the number of rows as its divisor.
    """
    values = F.col(vector).cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector")).where(fine)
    width = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    size = width["width"] if width else 0
    rows = _numbered(rows.where(F.size("vector") == size))
    if not size:
        return Whitening(rows.select("vec_id", "vector", F.array().cast("array<double>").alias("whitened")), width["n"] if width else 0, [], [], 0.0, 0.0)
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("vector")[i]) for i in range(size)]).alias("sums")).first()
    n, sums = total["n"], np.array(total["sums"])

    centred = F.zip_with("vector", F.lit((sums / n).tolist()), lambda x, m: x - m)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    blocks = IndexedRowMatrix(indexed, n, size).toBlockMatrix(rows_per_block, size)
    # About four blocks meet in one task.
    covariance = _scatter(blocks, max(1, -(-n // (4 * rows_per_block)))) / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, axes = variances[::-1], axes[:, ::-1]
    rounding = max(variances[0], np.abs(sums / n).max() ** 2 * np.finfo(float).eps) * size * np.finfo(float).eps
    used = int(min(components, np.count_nonzero(variances > rounding)))
    if not used:
        return Whitening(rows.select("vec_id", "vector", F.array().cast("array<double>").alias("whitened")), n, sums.tolist(), [], float(np.trace(covariance)), 0.0)

    matrix = axes[:, :used] / np.sqrt(variances[:used])
    spark = vectors.sparkSession
    weights = spark.sparkContext.parallelize([((0, 0), DenseMatrix(size, used, matrix.ravel(order="F")))], 1)
    projected = blocks.multiply(BlockMatrix(weights, size, used)).toIndexedRowMatrix().rows
    found = cut_lineage(projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("index long, whitened array<double>"))
    pairs = [(i, j) for i in range(used) for j in range(i, used)]
    w = F.col("whitened")
    moments = found.agg(*[F.avg(w[i]) for i in range(used)], *[F.avg(w[i] * w[j]) for i, j in pairs]).first()
    error = max(abs(moments[used + k] - moments[i] * moments[j] - (i == j)) for k, (i, j) in enumerate(pairs))
    return Whitening(rows.join(found, "index").drop("index"), n, sums.tolist(), variances[:used].tolist(), float(np.trace(covariance)), error)
