"""Zone geometry as DataFrame jobs.

Zones carry ``geom ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>``: polygons, rings,
vertices, ``[lon, lat(, alt)]``. The first ring of a polygon is its outer
ring and the rest are holes. Rings may omit the closing vertex.

Point-in-polygon for the whole grid is done by scan-line rasterisation
instead of testing every cell against every edge: each edge is exploded to
the grid rows it crosses, the crossings of a row are sorted, and the cells
whose centres fall between crossing pairs are emitted. That is exactly the
even-odd rule (a cell is inside when an odd number of crossings lies at or
left of its centre), and its cost grows with the zone outline plus the cells
emitted, never with cells x edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grovewatch.grid import DEFAULT_GRID, GridSpec

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563


def zone_rings(zones: DataFrame, id_col: str = "zone_id", geom_col: str = "geom") -> DataFrame:
    """One row per ring: ``zone_id, poly_idx, ring_idx, ring``."""
    polys = zones.select(
        F.col(id_col).alias("zone_id"), F.posexplode(geom_col).alias("poly_idx", "poly")
    )
    return polys.select(
        "zone_id", "poly_idx", F.posexplode("poly").alias("ring_idx", "ring")
    )


def ring_edges(rings: DataFrame) -> DataFrame:
    """One row per ring edge, the ring closed implicitly.

    The edge from the last vertex back to the first is always added; for a
    ring that is already closed it has zero length and changes nothing.
    """
    def nxt(i):
        return F.element_at(F.col("ring"), F.pmod(i + 1, F.size("ring")) + 1)

    edges = rings.select(
        "zone_id",
        "poly_idx",
        "ring_idx",
        F.posexplode(
            F.transform(
                "ring",
                lambda v, i: F.struct(
                    v[0].alias("lon1"),
                    v[1].alias("lat1"),
                    nxt(i)[0].alias("lon2"),
                    nxt(i)[1].alias("lat2"),
                ),
            )
        ).alias("edge_idx", "e"),
    )
    return edges.select("zone_id", "poly_idx", "ring_idx", "edge_idx", "e.*")


def zone_edges(zones: DataFrame, id_col: str = "zone_id", geom_col: str = "geom") -> DataFrame:
    return ring_edges(zone_rings(zones, id_col, geom_col))


def zone_cells(
    zones: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    id_col: str = "zone_id",
    geom_col: str = "geom",
) -> DataFrame:
    """``(zone_id, x, y)`` for every grid cell whose centre is inside the zone.

    Even-odd rule over all rings of all polygons; overlapping zones each get
    the cell. A centre exactly on an edge follows the half-open rule of the
    classic crossing test.
    """
    edges = zone_edges(zones, id_col, geom_col).where(F.col("lat1") != F.col("lat2"))
    lo = F.least("lat1", "lat2")
    hi = F.greatest("lat1", "lat2")
    step, lat0 = F.lit(grid.step), F.lit(grid.lat0)
    # Candidate rows, widened by one on each side; the exact test follows.
    y_first = F.floor((lat0 - hi) / step - F.lit(0.5)).cast("int")
    y_last = F.ceil((lat0 - lo) / step - F.lit(0.5)).cast("int")
    rows = edges.withColumn("y", F.explode(F.sequence(y_first, y_last)))
    lat_c = grid.centre_lat("y")
    rows = rows.where((F.col("lat1") > lat_c) != (F.col("lat2") > lat_c))
    xc = F.col("lon1") + (lat_c - F.col("lat1")) * (F.col("lon2") - F.col("lon1")) / (
        F.col("lat2") - F.col("lat1")
    )
    crossings = rows.groupBy("zone_id", "y").agg(F.sort_array(F.collect_list(xc)).alias("xs"))
    spans = crossings.select(
        "zone_id",
        "y",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1),
                lambda i: F.struct(
                    F.element_at("xs", 2 * i + 1).alias("c0"),
                    F.element_at("xs", 2 * i + 2).alias("c1"),
                ),
            )
        ).alias("s"),
    ).where(F.size("xs") >= 2)
    lon0 = F.lit(grid.lon0)
    x_first = F.floor((F.col("s.c0") - lon0) / step - F.lit(0.5)).cast("int")
    x_last = F.ceil((F.col("s.c1") - lon0) / step - F.lit(0.5)).cast("int")
    cells = spans.select(
        "zone_id", "y", "s", F.explode(F.sequence(x_first, x_last)).alias("x")
    )
    lon_c = grid.centre_lon("x")
    cells = cells.where((lon_c >= F.col("s.c0")) & (lon_c < F.col("s.c1")))
    # Even-odd: a cell lies in at most one span of a row, so no duplicates.
    return cells.select("zone_id", "x", "y")


def bbox_overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    left_box: tuple[str, str, str, str] = ("lon_min", "lon_max", "lat_min", "lat_max"),
    right_box: tuple[str, str, str, str] = ("lon_min", "lon_max", "lat_min", "lat_max"),
    tile_deg: float = 0.5,
) -> DataFrame:
    """``(left_id, right_id)`` for bounding boxes that overlap or touch.

    A spatial equi-join: each box is exploded to the coarse tiles it covers,
    the sides are joined on the tile, and the pair is kept only in the tile
    holding the lower-left corner of the intersection, so no pair repeats
    and no distinct is needed.
    """
    t = F.lit(float(tile_deg))

    def tiles(df: DataFrame, idc: str, box, prefix: str) -> DataFrame:
        lo_x, hi_x, lo_y, hi_y = (F.col(c) for c in box)
        return df.select(
            F.col(idc).alias(f"{prefix}_id"),
            lo_x.alias(f"{prefix}_x0"),
            hi_x.alias(f"{prefix}_x1"),
            lo_y.alias(f"{prefix}_y0"),
            hi_y.alias(f"{prefix}_y1"),
            F.explode(F.sequence(F.floor(lo_x / t), F.floor(hi_x / t))).alias("tx"),
            F.sequence(F.floor(lo_y / t), F.floor(hi_y / t)).alias("_tys"),
        ).withColumn("ty", F.explode("_tys")).drop("_tys")

    lt = tiles(left, left_id, left_box, "l")
    rt = tiles(right, right_id, right_box, "r")
    j = lt.join(rt, ["tx", "ty"])
    overlap = (
        (F.col("l_x0") <= F.col("r_x1"))
        & (F.col("l_x1") >= F.col("r_x0"))
        & (F.col("l_y0") <= F.col("r_y1"))
        & (F.col("l_y1") >= F.col("r_y0"))
    )
    corner_x = F.floor(F.greatest("l_x0", "r_x0") / t)
    corner_y = F.floor(F.greatest("l_y0", "r_y0") / t)
    return j.where(overlap & (F.col("tx") == corner_x) & (F.col("ty") == corner_y)).select(
        F.col("l_id").alias(left_id), F.col("r_id").alias(right_id)
    )


def _authalic_q(s: Column) -> Column:
    """Twice the area between the equator and a latitude with sine ``s``, per radian of longitude and a^2."""
    e = math.sqrt(WGS84_F * (2 - WGS84_F))
    return F.lit(1 - e * e) * (s / (1 - e * e * s * s) - F.lit(1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s)))


def ring_areas_m2(zones: DataFrame, id_col: str = "zone_id", geom_col: str = "geom") -> DataFrame:
    """Unsigned area of every ring on the WGS84 ellipsoid: ``zone_id, poly_idx, ring_idx, area_m2``.

    Edges are geodesics. Latitudes become authalic ones, which keep areas on a
    sphere, and each edge adds the spherical excess between it and the equator.
    """
    edges = zone_edges(zones, id_col, geom_col)
    e = math.sqrt(WGS84_F * (2 - WGS84_F))
    pole = (1 - e * e) * (1 / (1 - e * e) - math.log((1 - e) / (1 + e)) / (2 * e))
    half = lambda lat: F.tan(F.asin(_authalic_q(F.sin(F.radians(lat))) / pole) / 2)
    t1, t2 = half("lat1"), half("lat2")
    excess = 2 * F.atan2(F.tan(F.radians(F.col("lon2") - F.col("lon1")) / 2) * (t1 + t2), 1 + t1 * t2)
    return edges.groupBy("zone_id", "poly_idx", "ring_idx").agg(
        (F.abs(F.sum(excess)) * F.lit(WGS84_A * WGS84_A * pole / 2)).alias("area_m2")
    )


def zone_area_ha(zones: DataFrame, id_col: str = "zone_id", geom_col: str = "geom") -> DataFrame:
    """Ellipsoidal area per zone in hectares: outer rings minus holes."""
    rings = ring_areas_m2(zones, id_col, geom_col)
    signed = F.when(F.col("ring_idx") == 0, F.col("area_m2")).otherwise(-F.col("area_m2"))
    return rings.groupBy("zone_id").agg((F.sum(signed) / F.lit(10000.0)).alias("area_ha"))


def geom_bounds(geom: Column | str) -> dict[str, Column]:
    """Bounding box of all vertices of a geometry column."""
    geom = F.col(geom) if isinstance(geom, str) else geom
    verts = F.flatten(F.flatten(geom))
    lons = F.transform(verts, lambda v: v[0])
    lats = F.transform(verts, lambda v: v[1])
    return {
        "lon_min": F.array_min(lons),
        "lon_max": F.array_max(lons),
        "lat_min": F.array_min(lats),
        "lat_max": F.array_max(lats),
    }


def _coord_text(v: Column) -> Column:
    return F.concat_ws(" ", v[0].cast("string"), v[1].cast("string"))


def closed_ring(ring: Column) -> Column:
    """The ring with its first vertex appended when it is not already closed."""
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    return F.when(first == last, ring).otherwise(F.concat(ring, F.array(first)))


def geom_wkt(geom: Column | str) -> Column:
    """MULTIPOLYGON WKT, rings closed, shortest round-trip decimal text."""
    geom = F.col(geom) if isinstance(geom, str) else geom

    def ring_txt(r):
        return F.concat(
            F.lit("("), F.array_join(F.transform(closed_ring(r), _coord_text), ", "), F.lit(")")
        )

    def poly_txt(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring_txt), ", "), F.lit(")"))

    return F.concat(
        F.lit("MULTIPOLYGON ("), F.array_join(F.transform(geom, poly_txt), ", "), F.lit(")")
    )
