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
)
SELECT x, y, patch_size, patch_size >= 10 AS kept FROM sizes
