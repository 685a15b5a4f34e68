"""Zone areas on the WGS84 ellipsoid against independent calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from grovewatch.operators import geometry

A = 6378137.0
F_ = 1 / 298.257223563
E2 = F_ * (2 - F_)
E = math.sqrt(E2)


def _q(lat_deg):
    s = math.sin(math.radians(lat_deg))
    return (1 - E2) * (s / (1 - E2 * s * s) - 1 / (2 * E) * math.log((1 - E * s) / (1 + E * s)))


def _zones(spark, rows):
    return spark.createDataFrame(rows, "zone_id long, geom array<array<array<array<double>>>>")


def test_rectangles_with_a_hole_and_two_polygons(spark):
    # Zone 1: an L-shape (unclosed outer ring) with a square hole; zone 2: two separate squares.
    ell = [[26.0, 39.0], [26.02, 39.0], [26.02, 39.01], [26.01, 39.01], [26.01, 39.03], [26.0, 39.03]]
    hole = [[26.002, 39.002], [26.004, 39.002], [26.004, 39.004], [26.002, 39.004], [26.002, 39.002]]
    sq1 = [[27.0, 40.0], [27.01, 40.0], [27.01, 40.01], [27.0, 40.01], [27.0, 40.0]]
    sq2 = [[28.0, 38.0], [28.0, 38.02], [28.03, 38.02], [28.03, 38.0]]
    zones = _zones(spark, [(1, [[ell, hole]]), (2, [[sq1], [sq2]])])
    got = {r["zone_id"]: r["area_ha"] for r in geometry.zone_area_ha(zones).collect()}
    z1 = _geodesic_m2(ell) - _geodesic_m2(hole[:-1])
    z2 = _geodesic_m2(sq1[:-1]) + _geodesic_m2(sq2)
    assert got[1] == pytest.approx(z1 / 1e4, rel=1e-6)
    assert got[2] == pytest.approx(z2 / 1e4, rel=1e-6)


def _geodesic_m2(ring, pieces=4000):
    """Area by walking along each edge on the authalic sphere and adding strips down to the equator."""
    pole = _q(90)

    def vector(lon, lat):
        s, lam = _q(lat) / pole, math.radians(lon)
        return np.array([math.sqrt(1 - s * s) * math.cos(lam), math.sqrt(1 - s * s) * math.sin(lam), s])

    total = 0.0
    for p, q in zip(ring, ring[1:] + ring[:1]):
        u, v = vector(*p), vector(*q)
        angle = math.acos(u @ v)
        t = np.linspace(0, 1, pieces + 1)[:, None]
        way = (np.sin((1 - t) * angle) * u + np.sin(t * angle) * v) / math.sin(angle)
        lam = np.arctan2(way[:, 1], way[:, 0])
        total += float(((way[1:, 2] + way[:-1, 2]) / 2 * np.diff(lam)).sum())
    return abs(total) * A * A * pole / 2


def test_long_slanted_edges_are_geodesics(spark):
    ring = [[20.0, 30.0], [29.0, 41.0], [33.0, 33.0]]
    got = geometry.zone_area_ha(_zones(spark, [(1, [[ring]])])).first()["area_ha"]
    assert got == pytest.approx(_geodesic_m2(ring) / 1e4, rel=1e-6)
