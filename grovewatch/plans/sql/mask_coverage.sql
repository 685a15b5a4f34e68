-- 8-connected patches as the reachability closure of neighbouring cells.
WITH RECURSIVE s AS (
  SELECT DISTINCT scene_id, lon_min, lon_max, lat_min, lat_max FROM scenes
  WHERE product = 'L2A' AND cloud_pct < 20 AND date >= DATE '2024-04-01' AND date < DATE '2024-10-01'
),
px AS (
  SELECT DISTINCT ON (scene_id, x, y) scene_id, x, y, CAST(b4 AS DOUBLE) AS b4, CAST(b5 AS DOUBLE) AS b5, CAST(b8 AS DOUBLE) AS b8 FROM pixels
  WHERE scene_id IN (SELECT scene_id FROM s) AND date >= DATE '2024-04-01' AND date < DATE '2024-10-01'
),
med AS (
  SELECT x, y, median((b8 - b4) / NULLIF(b8 + b4, 0)) AS ndvi, median((b8 - b5) / NULLIF(b8 + b5, 0)) AS ndre
  FROM px GROUP BY x, y
),
comp AS (SELECT * FROM med WHERE ndvi IS NOT NULL),
oncells AS (SELECT x, y FROM comp WHERE ndvi >= 0.4),
reach AS (
  SELECT x AS ax, y AS ay, x AS bx, y AS cy FROM oncells
  UNION
  SELECT r.ax, r.ay, o.x, o.y FROM reach r JOIN oncells o ON abs(o.x - r.bx) <= 1 AND abs(o.y - r.cy) <= 1
),
sizes AS (
  SELECT ax AS x, ay AS y, count(*) AS patch_size, min(bx * 1000000 + cy) AS pid FROM reach GROUP BY ax, ay
),
masked AS (
  SELECT c.x, c.y, c.ndvi, c.ndre,
    CAST(CASE WHEN c.ndvi < 0.4 THEN 0 WHEN sz.patch_size >= 10 THEN 1 END AS TINYINT) AS mask
  FROM comp c LEFT JOIN sizes sz USING (x, y)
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
zcells AS (SELECT zone_id, x, y FROM hits GROUP BY zone_id, x, y HAVING count(*) % 2 = 1)
SELECT CAST(z.zone_id AS BIGINT) AS zone_id, count(*) AS zone_pixels, count(*) FILTER (WHERE m.mask = 1) AS mask_pixels,
  count(*) FILTER (WHERE m.mask = 1) / count(*) AS fraction,
  count(*) FILTER (WHERE m.mask = 1) * 0.01 AS mask_ha, count(*) FILTER (WHERE m.mask = 1) * 0.0001 AS mask_km2
FROM zcells z JOIN masked m USING (x, y) GROUP BY z.zone_id
