import numpy as np
from pyspark.sql import functions as F

from grovewatch.llm.vector_search import nearest_vectors


def exact(rows, k):
    ids = np.array(sorted(rows))
    x = np.array([rows[i] for i in ids], float)
    x = x / np.linalg.norm(x, axis=1)[:, None]
    out = {}
    for n, i in enumerate(ids):
        if i % 50 == 0:
            scores = np.round(x @ x[n], 12)
            order = [j for j in np.lexsort((ids, -scores)) if j != n][:k]
            out[int(i)] = [(int(ids[j]), scores[j]) for j in order]
    return out


def test_recall_on_the_embeddings(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    want = exact({r.vec_id: r.embedding for r in table.collect()}, 5)
    got = nearest_vectors(table, F.col("vec_id") % 50 == 0, shard_rows=250, least=120).collect()
    hits = sum(r.vec_id in {i for i, _ in want[r.query_id]} for r in got)
    assert len(got) == 5 * len(want) and hits >= 0.9 * len(got)


def test_ties_odd_vectors_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [1.0, 0.0]), (1, [1.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [float("inf"), 1.0]), (9, [1.0]), (3, [2.0, 0.0]), (50, None), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 2), (0, 2, 3), (0, 3, 1)]
    assert abs(got[2].score - 0.5**0.5) < 1e-12
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0
