-- 8-connected patches as the reachability closure of neighbouring cells.
WITH RECURSIVE s AS (
  SELECT DISTINCT scene_id, lon_min, lon_max, lat_min, lat_max FROM scenes
  WHERE product = 'L2A' AND cloud_pct < 20 AND date >= DATE '2023-04-01' AND date < DATE '2023-10-01'
),
px AS (
  SELECT DISTINCT ON (scene_id, x, y) scene_id, x, y, CAST(b4 AS DOUBLE) AS b4, CAST(b8 AS DOUBLE) AS b8 FROM pixels
  WHERE scene_id IN (SELECT scene_id FROM s) AND date >= DATE '2023-04-01' AND date < DATE '2023-10-01'
),
per AS (
  SELECT x, y, count(*) FILTER (WHERE (b8 - b4) / NULLIF(b8 + b4, 0) >= 0.4) AS hits FROM px GROUP BY x, y
),
cover AS (
  SELECT p.x, p.y, count(s.scene_id) AS n_scenes
  FROM per p LEFT JOIN s
    ON 26.35 + 0.001 * (p.x + 0.5) BETWEEN s.lon_min AND s.lon_max
   AND 39.9 - 0.001 * (p.y + 0.5) BETWEEN s.lat_min AND s.lat_max
  GROUP BY p.x, p.y
),
st AS (SELECT p.x, p.y, c.n_scenes, p.hits, p.hits >= 0.7 * c.n_scenes AS stable FROM per p JOIN cover c USING (x, y)),
oncells AS (SELECT x, y FROM st WHERE stable),
reach AS (
  SELECT x AS ax, y AS ay, x AS bx, y AS cy FROM oncells
  UNION
  SELECT r.ax, r.ay, o.x, o.y FROM reach r JOIN oncells o ON abs(o.x - r.bx) <= 1 AND abs(o.y - r.cy) <= 1
),
sizes AS (
  SELECT ax AS x, ay AS y, count(*) AS patch_size, min(bx * 1000000 + cy) AS pid FROM reach GROUP BY ax, ay
)
SELECT count(*) AS n_cells, 0.01 * count(*) AS area_ha, CAST(min(x) AS INT) AS x_min, CAST(max(x) AS INT) AS x_max,
  CAST(min(y) AS INT) AS y_min, CAST(max(y) AS INT) AS y_max
FROM sizes WHERE patch_size >= 10 GROUP BY pid
