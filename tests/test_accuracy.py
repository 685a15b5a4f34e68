"""Grove masks against surveyed parcels, compared with a plain search for the cells of each parcel."""

from __future__ import annotations

from collections import Counter

import pytest

from grovewatch.grid import DEFAULT_GRID
from grovewatch.plans import accuracy, raster
from grovewatch.sources.tables import Tables


def inside(ring, lon, lat):
    hit = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > lat) != (y2 > lat) and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1):
            hit = not hit
    return hit


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_counts_match_a_plain_search(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    masks = {
        "threshold_mask": {(r.x, r.y): r.mask for r in raster.threshold_mask(spark, data_dir).collect()},
        "red_edge_refine": {(r.x, r.y): r.refined for r in raster.red_edge_refine(spark, data_dir).collect()},
        "stable_mask": {(r.x, r.y): r.mask for r in raster.stable_mask(spark, data_dir).collect()},
        "grove_area": {(r.x, r.y): int(r.patch_id is not None) for r in raster.grove_cells(t).collect() if r.ndvi_median is not None},
    }
    parcels = {r.parcel_id: r for r in t.parcels.select("parcel_id", "class", "geom").collect()}
    n_cells, n_grove = Counter(), Counter()
    for p in parcels.values():
        ring = [tuple(v[:2]) for v in p.geom[0][0]]
        label = "Unknown" if p["class"] is None else p["class"].strip().capitalize()
        for name, mask in masks.items():
            for (x, y), value in mask.items():
                if len(ring) >= 3 and inside(ring, DEFAULT_GRID.lon0 + DEFAULT_GRID.step * (x + 0.5), DEFAULT_GRID.lat0 - DEFAULT_GRID.step * (y + 0.5)):
                    n_cells[name, label] += 1
                    n_grove[name, label] += value == 1
    got = accuracy.mask_accuracy(spark, data_dir, f"{tmp_path}/marked").collect()
    assert {(r.mask_name, r.label): (r.n_cells, r.n_grove) for r in got} == {k: (n, n_grove[k]) for k, n in n_cells.items()}
    assert all(r.grove_pct == pytest.approx(100 * r.n_grove / r.n_cells) for r in got)


def test_repeated_and_overlapping_parcels(spark):
    at = lambda x, y: [DEFAULT_GRID.lon0 + DEFAULT_GRID.step * x, DEFAULT_GRID.lat0 - DEFAULT_GRID.step * y]
    square = lambda a, b: [[[at(a, a), at(b, a), at(b, b), at(a, b)]]]
    rows = [(1, "Crop ", square(0, 2)), (1, "Crop ", square(0, 2)), (2, "CROP", square(1, 3)), (3, None, square(2, 3)), (4, "Bare", [[[at(0, 0), at(1, 1)]]])]
    parcels = spark.createDataFrame(rows, "parcel_id long, class string, geom array<array<array<array<double>>>>")
    masks = spark.createDataFrame([("m", 0, 0, False), ("m", 1, 1, True), ("m", 2, 2, True), ("m", 9, 9, True), ("none", 0, 0, False)], "mask_name string, x int, y int, grove boolean")
    got = accuracy.agreement(masks, parcels)
    assert sorted(tuple(r) for r in got.collect()) == [("m", "Crop", 4, 3, 75.0), ("m", "Unknown", 1, 1, 100.0), ("none", "Crop", 1, 0, 0.0)]
    assert sorted(tuple(r) for r in accuracy.marked_classes(got).collect()) == [("m", "Crop", 4, 75.0), ("m", "Unknown", 4, 25.0), ("none", "Crop", 0, None)]
