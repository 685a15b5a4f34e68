-- 8-connected patches as the reachability closure of neighbouring cells.
WITH RECURSIVE s AS (
  SELECT DISTINCT scene_id, lon_min, lon_max, lat_min, lat_max FROM scenes
  WHERE product = 'L2A' AND cloud_pct < 30 AND date >= DATE '2024-04-01' AND date < DATE '2024-10-01'
),
px AS (
  SELECT DISTINCT ON (scene_id, x, y) scene_id, x, y, CAST(b4 AS DOUBLE) AS b4, CAST(b8 AS DOUBLE) AS b8 FROM pixels
  WHERE scene_id IN (SELECT scene_id FROM s) AND date >= DATE '2024-04-01' AND date < DATE '2024-10-01'
),
gv AS (
  SELECT x, y, median((b8 - b4) / NULLIF(b8 + b4, 0)) AS ndvi_median, max((b8 - b4) / NULLIF(b8 + b4, 0)) AS ndvi_max
  FROM px GROUP BY x, y
),
oncells AS (SELECT x, y FROM gv WHERE ndvi_median > 0.4),
reach AS (
  SELECT x AS ax, y AS ay, x AS bx, y AS cy FROM oncells
  UNION
  SELECT r.ax, r.ay, o.x, o.y FROM reach r JOIN oncells o ON abs(o.x - r.bx) <= 1 AND abs(o.y - r.cy) <= 1
),
sizes AS (
  SELECT ax AS x, ay AS y, count(*) AS patch_size, min(bx * 1000000 + cy) AS pid FROM reach GROUP BY ax, ay
),
poly AS (SELECT zone_id, unnest(geom) AS poly FROM zones),
ring AS (SELECT zone_id, unnest(poly) AS ring FROM poly),
closed AS (
  SELECT zone_id, CASE WHEN ring[1] = ring[len(ring)] THEN ring ELSE list_append(ring, ring[1]) END AS r
  FROM ring
),
idx AS (SELECT zone_id, r, unnest(range(1, len(r))) AS i FROM closed),
edges AS (
  SELECT zone_id, r[i][1] AS lon1, r[i][2] AS lat1, r[i + 1][1] AS lon2, r[i + 1][2] AS lat2
  FROM idx WHERE r[i][2] <> r[i + 1][2]
),
cells AS (
  SELECT DISTINCT x, y, 26.35 + 0.001 * (x + 0.5) AS cx, 39.9 - 0.001 * (y + 0.5) AS cy FROM pixels
),
hits AS (
  SELECT e.zone_id, c.x, c.y
  FROM cells c JOIN edges e ON (e.lat1 > c.cy) <> (e.lat2 > c.cy)
  WHERE c.cx < e.lon1 + (c.cy - e.lat1) * (e.lon2 - e.lon1) / (e.lat2 - e.lat1)
),
zcells AS (SELECT zone_id, x, y FROM hits GROUP BY zone_id, x, y HAVING count(*) % 2 = 1),
g AS (
  SELECT z.zone_id, count(gv.ndvi_median) AS n_valid,
    count(*) FILTER (WHERE sz.patch_size >= 10) AS grove_cells,
    count(DISTINCT CASE WHEN sz.patch_size >= 10 THEN sz.pid END) AS n_patches,
    count(*) FILTER (WHERE gv.ndvi_max > 0.6) AS n_canopy
  FROM zcells z JOIN gv USING (x, y) LEFT JOIN sizes sz USING (x, y)
  GROUP BY z.zone_id
),
ga AS (
  SELECT CAST(zz.zone_id AS BIGINT) AS zone_id, coalesce(g.grove_cells, 0) * 0.01 AS grove_ha,
    coalesce(g.n_patches, 0) AS n_patches, coalesce(g.n_valid, 0) AS n_valid_pixels,
    coalesce(g.grove_cells, 0) AS grove_cells, coalesce(g.n_canopy, 0) AS n_canopy_pixels
  FROM zones zz LEFT JOIN g ON g.zone_id = zz.zone_id
),
est AS (
  SELECT zone_id, n_canopy_pixels, grove_ha,
    n_canopy_pixels * 100.0 / (pi() * 4.0) AS canopy, grove_ha * 10000.0 / 36.0 AS grid
  FROM ga
),
r AS (SELECT *, least(canopy, grid) / NULLIF(greatest(canopy, grid), 0) AS ratio FROM est),
t AS (
  SELECT zone_id, n_canopy_pixels,
    CASE WHEN n_canopy_pixels = 0 THEN 0.0 WHEN grove_ha <= 0 THEN canopy WHEN ratio > 0.6 THEN (canopy + grid) / 2 ELSE grid END AS e,
    CASE WHEN n_canopy_pixels > 0 AND grove_ha > 0 AND ratio > 0.8 THEN 'medium' ELSE 'low' END AS confidence
  FROM r
)
SELECT t.zone_id, ga.grove_ha, CAST(round_even(t.e / 100, 0) * 100 AS BIGINT) AS tree_count, t.confidence,
  CASE WHEN t.confidence IN ('medium', 'high') THEN 'tree_count' ELSE 'grove_area_ha' END AS primary_metric,
  CASE WHEN t.confidence IN ('medium', 'high') THEN round_even(t.e / 100, 0) * 100 ELSE ga.grove_ha END AS primary_value
FROM t JOIN ga USING (zone_id)
