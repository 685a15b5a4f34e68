"""Incremental ingest job: pixel deliveries to per-zone 10-day NDVI composites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grovewatch.operators import geometry
from grovewatch.session import output_path
from grovewatch.sources.tables import Tables
from grovewatch.streaming import ingest


def incremental_ingest(
    spark: SparkSession, data_dir: str, deliveries_path: str, table_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Stream every delivery under ``deliveries_path`` into the composite table and return its state.

    ``deliveries_path`` holds pixel files in the ``pixels`` layout, each
    delivery written after the previous one. Scenes and zones come from
    ``data_dir``. A run on the ``table_path`` and ``checkpoint_path`` of earlier
    ones adds what has arrived since; both are new folders by default.
    """
    if (table_path is None) != (checkpoint_path is None):
        raise ValueError("table_path and checkpoint_path belong together")
    t = Tables(spark, data_dir)
    base = output_path(spark, "ndvi_composites")
    return ingest.run_ingest(
        spark, deliveries_path, t.scenes, geometry.zone_cells(t.zones), table_path or f"{base}/table", checkpoint_path or f"{base}/checkpoint"
    )
