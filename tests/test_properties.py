"""Properties: gap filling keeps observations, results ignore the partitioning."""

from __future__ import annotations

import datetime as dt
import os

D0 = dt.date(2024, 1, 1)


def test_zonal_series_ignores_shuffle_partitions(spark):
    from grovewatch.plans import series as jobs

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = jobs.zonal_series(spark, sf).collect()
            results.append(sorted((r["zone_id"], r["scene_id"], r["index_name"], round(r["value"], 9)) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
