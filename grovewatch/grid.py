"""The shared integer pixel grid.

Every scene is resampled onto one grid: ``x`` grows east and ``y`` grows
south. Cell ``(x, y)`` spans longitudes ``lon0 + step*x .. lon0 + step*(x+1)``
and latitudes ``lat0 - step*(y+1) .. lat0 - step*y``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    lon0: float = 26.35
    lat0: float = 39.9
    step: float = 0.001
    # Area credited to one cell when converting counts to hectares. Kept
    # separate from the true cell size: masks and grove areas are reported
    # at the nominal 10 m x 10 m Sentinel-2 pixel.
    pixel_area_m2: float = 100.0
    # Nominal ground size of one pixel in metres (used by tree counts).
    pixel_size_m: float = 10.0

    def centre_lon(self, x: Column | str) -> Column:
        x = F.col(x) if isinstance(x, str) else x
        return F.lit(self.lon0) + F.lit(self.step) * (x + F.lit(0.5))

    def centre_lat(self, y: Column | str) -> Column:
        y = F.col(y) if isinstance(y, str) else y
        return F.lit(self.lat0) - F.lit(self.step) * (y + F.lit(0.5))

    def x_of_lon(self, lon: Column) -> Column:
        """Column index whose cell contains ``lon``."""
        return F.floor((lon - F.lit(self.lon0)) / F.lit(self.step)).cast("int")

    def y_of_lat(self, lat: Column) -> Column:
        """Row index whose cell contains ``lat``."""
        return F.floor((F.lit(self.lat0) - lat) / F.lit(self.step)).cast("int")

    @property
    def cell_ha(self) -> float:
        return self.pixel_area_m2 / 10000.0

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULT_GRID = GridSpec()
