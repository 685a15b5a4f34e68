WITH rings AS (
  SELECT parcel_id,
    CASE WHEN class IS NULL THEN 'Unknown'
         ELSE upper(substr(trim(class), 1, 1)) || lower(substr(trim(class), 2)) END AS label,
    list_transform(geom[1][1], lambda q: [q[1], q[2]]) AS ring
  FROM parcels
  WHERE len(geom[1][1]) >= 3
),
closed AS (
  SELECT parcel_id, label,
    CASE WHEN ring[1] = ring[len(ring)] THEN ring ELSE list_append(ring, ring[1]) END AS r
  FROM rings
),
idx AS (SELECT parcel_id, r, unnest(range(1, len(r))) AS i FROM closed),
edges AS (
  SELECT parcel_id, r[i][1] AS lon1, r[i][2] AS lat1, r[i + 1][1] AS lon2, r[i + 1][2] AS lat2
  FROM idx WHERE r[i][2] <> r[i + 1][2]
),
s AS (
  SELECT DISTINCT scene_id FROM scenes
  WHERE product = 'L2A' AND cloud_pct < 20 AND date >= DATE '2024-04-01' AND date <= DATE '2024-09-30'
),
px AS (
  SELECT DISTINCT ON (scene_id, x, y) scene_id, x, y, b4, b8, b11 FROM pixels
  WHERE scene_id IN (SELECT scene_id FROM s) AND date >= DATE '2024-04-01' AND date <= DATE '2024-09-30'
),
comp AS (
  SELECT x, y, median(b4) AS b4, median(b8) AS b8, median(b11) AS b11,
    26.35 + 0.001 * (x + 0.5) AS cx, 39.9 - 0.001 * (y + 0.5) AS cy
  FROM px GROUP BY x, y
),
hits AS (
  SELECT e.parcel_id, c.x, c.y
  FROM comp c JOIN edges e ON (e.lat1 > c.cy) <> (e.lat2 > c.cy)
  WHERE c.cx < e.lon1 + (c.cy - e.lat1) * (e.lon2 - e.lon1) / (e.lat2 - e.lat1)
),
inside AS (SELECT parcel_id, x, y FROM hits GROUP BY 1, 2, 3 HAVING count(*) % 2 = 1)
SELECT CAST(i.parcel_id AS BIGINT) AS parcel_id, i.x, i.y, cl.label, c.b4, c.b8, c.b11
FROM inside i JOIN comp c USING (x, y) JOIN closed cl USING (parcel_id)
WHERE c.b4 IS NOT NULL AND c.b8 IS NOT NULL AND c.b11 IS NOT NULL
