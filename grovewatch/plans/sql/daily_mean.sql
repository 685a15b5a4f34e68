WITH poly AS (SELECT zone_id, unnest(geom) AS poly FROM zones),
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
inside AS (SELECT zone_id, x, y FROM hits GROUP BY zone_id, x, y HAVING count(*) % 2 = 1),
s AS (SELECT DISTINCT scene_id FROM scenes WHERE product = 'L2A'),
px AS (
  SELECT DISTINCT ON (scene_id, x, y) scene_id, date, x, y,
    CAST(b2 AS DOUBLE) AS b2, CAST(b3 AS DOUBLE) AS b3, CAST(b4 AS DOUBLE) AS b4,
    CAST(b5 AS DOUBLE) AS b5, CAST(b8 AS DOUBLE) AS b8
  FROM pixels WHERE scene_id IN (SELECT scene_id FROM s)
),
v AS (
  SELECT i.zone_id, px.scene_id, px.date,
    (b8 - b4) / NULLIF(b8 + b4, 0) AS NDVI,
    (b8 - b5) / NULLIF(b8 + b5, 0) AS NDRE,
    2.5 * (b8 - b4) / NULLIF(b8 + 6 * b4 - 7.5 * b2 + 1, 0) AS EVI,
    (b8 - b3) / NULLIF(b8 + b3, 0) AS GNDVI,
    CASE WHEN (2 * b8 + 1) * (2 * b8 + 1) - 8 * (b8 - b4) >= 0
         THEN (2 * b8 + 1 - sqrt((2 * b8 + 1) * (2 * b8 + 1) - 8 * (b8 - b4))) / 2 END AS MSAVI2
  FROM px JOIN inside i USING (x, y)
),
long AS (
  SELECT zone_id, scene_id, date, 'NDVI' AS index_name, NDVI AS value FROM v
  UNION ALL SELECT zone_id, scene_id, date, 'NDRE', NDRE FROM v
  UNION ALL SELECT zone_id, scene_id, date, 'EVI', EVI FROM v
  UNION ALL SELECT zone_id, scene_id, date, 'GNDVI', GNDVI FROM v
  UNION ALL SELECT zone_id, scene_id, date, 'MSAVI2', MSAVI2 FROM v
),
zs AS (
  SELECT zone_id, scene_id, min(date) AS date, avg(value) AS value
  FROM long WHERE value IS NOT NULL AND index_name = 'NDVI'
  GROUP BY zone_id, scene_id
)
SELECT CAST(zone_id AS BIGINT) AS zone_id, date, avg(value) AS value, count(*) AS n_scenes
FROM zs GROUP BY zone_id, date
