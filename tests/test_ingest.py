"""The streaming ingest resumes on the paths of an earlier run and counts each pixel once."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from grovewatch.plans import ingest
from grovewatch.sources.tables import Tables


def test_a_late_delivery_between_two_runs(spark, small_dir, tmp_path):
    pixels = Tables(spark, small_dir).pixels
    cut = pixels.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.6)).first()[0]
    early = F.unix_micros("ingested_at") <= cut
    source, paths = str(tmp_path / "in"), (str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    pixels.where(early).write.parquet(f"{source}/1")
    first = ingest.incremental_ingest(spark, small_dir, source, *paths)
    n_first = first.agg(F.sum("n_obs")).first()[0]
    # The second delivery repeats part of the first one.
    pixels.where(~early | (F.col("x") % 3 == 0)).write.parquet(f"{source}/2")
    ingest.incremental_ingest(spark, small_dir, source, *paths)
    again = ingest.incremental_ingest(spark, small_dir, source, *paths).collect()
    pixels.write.parquet(str(tmp_path / "whole"))
    whole = ingest.incremental_ingest(spark, small_dir, str(tmp_path / "whole")).collect()
    key = lambda r: (r.zone_id, r.window_start)
    assert sum(r.n_obs for r in again) > n_first > 0
    for a, b in zip(sorted(again, key=key), sorted(whole, key=key), strict=True):
        assert (a.zone_id, a.window_start, a.window_end, a.n_obs, a.last_ingested_at) == (b.zone_id, b.window_start, b.window_end, b.n_obs, b.last_ingested_at)
        assert a.ndvi_mean == pytest.approx(b.ndvi_mean)
    # Two runs over at most 72 months each.
    files = list(Path(paths[0], "_seen").rglob("*.parquet"))
    assert len(files) <= 2 * 72
    with pytest.raises(ValueError):
        ingest.incremental_ingest(spark, small_dir, source, paths[0])
