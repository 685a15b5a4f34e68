import random

import numpy as np
from pyspark.sql import functions as F

from grovewatch.llm.jobs import fold
from grovewatch.llm.quality import quality_scores



def test_held_out_labels_are_predicted(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    got = quality_scores(docs, labels, fold(5) == 0)
    assert got.count() == docs.count()
    rows = got.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == v] for v in (1, 0))
    ranked = np.mean([a > b for a in good for b in bad])
    assert ranked > 0.9 and np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_a_mark_at_the_end_of_a_long_text_counts(spark):
    draw = random.Random(6)
    plain = lambda n: " ".join("".join(draw.choice("abcdefg") for _ in range(5)) for _ in range(n))
    rows = [(i, plain(draw.choice([20, 600])) + (" #%#%#%#% " * 3 if i % 2 else ""), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = quality_scores(docs, docs.select("doc_id", F.col("score").alias("quality")), fold(5) == 0).where("held_out").collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in got]) > 0.95


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "x"), (None, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (77, 0)], "doc_id long, quality int")
    got = quality_scores(docs, labels, F.lit(False)).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert quality_scores(docs.limit(0), labels, fold(5) == 0).count() == 0
    assert quality_scores(docs, labels.limit(0), fold(5) == 0).count() == 4
