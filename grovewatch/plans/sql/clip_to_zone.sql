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
inside AS (
  SELECT x, y FROM hits WHERE zone_id = 1 GROUP BY x, y HAVING count(*) % 2 = 1
)
SELECT p.scene_id, p.date, p.x, p.y, p.b8 FROM pixels p JOIN inside USING (x, y)
