"""grovewatch: vegetation and orchard monitoring on Spark.

Turns tables of multispectral pixels, zone polygons, weather and production
statistics into per-zone vegetation indices, gap-filled and smoothed time
series, growing-season metrics, health and quality scores, grove density
estimates, feature tables and a land-cover classifier.

Layout:

* ``functions``  Column -> Column building blocks (indices, scores, text).
* ``operators``  DataFrame -> DataFrame jobs (geometry, rasters, series...).
* ``sources``    readers and writers (Parquet tables, GeoJSON, KML, CSV, JSON).
* ``plans``      named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  Structured Streaming ingest.
"""

from grovewatch.grid import GridSpec, DEFAULT_GRID

__all__ = ["GridSpec", "DEFAULT_GRID"]
