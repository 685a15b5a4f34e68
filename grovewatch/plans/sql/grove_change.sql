-- 8-connected patches of each year as the reachability closure of neighbouring cells.
WITH RECURSIVE s AS (
  SELECT DISTINCT scene_id FROM scenes
  WHERE product = 'L2A' AND cloud_pct < 30 AND year(date) BETWEEN 2019 AND 2024 AND month(date) BETWEEN 4 AND 9
),
px AS (
  SELECT DISTINCT ON (scene_id, x, y) year(date) AS year, x, y, CAST(b4 AS DOUBLE) AS b4, CAST(b8 AS DOUBLE) AS b8
  FROM pixels WHERE scene_id IN (SELECT scene_id FROM s)
),
gv AS (
  SELECT year, x, y, median((b8 - b4) / NULLIF(b8 + b4, 0)) AS ndvi FROM px GROUP BY ALL HAVING ndvi IS NOT NULL
),
oncells AS (SELECT year, x, y FROM gv WHERE ndvi > 0.4),
reach AS (
  SELECT year, x AS ax, y AS ay, x AS bx, y AS cy FROM oncells
  UNION
  SELECT r.year, r.ax, r.ay, o.x, o.y
  FROM reach r JOIN oncells o ON o.year = r.year AND abs(o.x - r.bx) <= 1 AND abs(o.y - r.cy) <= 1
),
groves AS (SELECT year, ax AS x, ay AS y FROM reach GROUP BY ALL HAVING count(*) >= 10),
cell AS (SELECT gv.year, x, y, groves.x IS NOT NULL AS grove FROM gv LEFT JOIN groves USING (year, x, y)),
pair AS (
  SELECT b.year, b.x, b.y, a.grove AS was, b.grove AS now FROM cell a JOIN cell b ON b.year = a.year + 1 AND a.x = b.x AND a.y = b.y
),
c AS (
  SELECT zone_id, year, count(*) AS n, count(*) FILTER (WHERE was AND now) AS kept,
    count(*) FILTER (WHERE now AND NOT was) AS gained, count(*) FILTER (WHERE was AND NOT now) AS lost
  FROM pair JOIN {{pixel_zone_join}} USING (x, y) GROUP BY ALL
)
SELECT CAST(z.zone_id AS BIGINT) AS zone_id, CAST(k.year AS INTEGER) AS year, coalesce(n, 0) AS n_cells,
  coalesce(kept, 0) * 0.01 AS kept_ha, coalesce(gained, 0) * 0.01 AS gained_ha, coalesce(lost, 0) * 0.01 AS lost_ha
FROM zones z CROSS JOIN range(2020, 2025) AS k(year) LEFT JOIN c ON c.zone_id = z.zone_id AND c.year = k.year
