"""Columns of the zone register."""

from __future__ import annotations

from pyspark.sql import DataFrame


def crop_columns(registry: DataFrame) -> tuple[str, str]:
    """The register's columns for crop area and tree count, whatever the crop: they end in _area_ha and _tree_count."""
    found = [next((c for c in registry.columns if c.endswith(end)), None) for end in ("_area_ha", "_tree_count")]
    if None in found:
        raise ValueError(f"no crop area or tree count among {registry.columns}")
    return found[0], found[1]
