WITH s AS (
  SELECT DISTINCT ON (scene_id) scene_id, sun_azimuth AS az,
    CAST(round(200 * tan(sun_zenith * 3.14159 / 180)) AS INT) AS d
  FROM scenes
  WHERE product = 'L2A' AND sun_azimuth IS NOT NULL AND sun_zenith IS NOT NULL
),
c AS (SELECT DISTINCT scene_id, x, y FROM cloud_prob WHERE probability > 50),
steps AS (
  SELECT c.scene_id, c.x, c.y, s.az, unnest(range(0, s.d + 1)) AS k FROM c JOIN s USING (scene_id)
),
cov AS (
  SELECT DISTINCT scene_id,
    x - CAST(round(k * sin(radians(az))) AS INT) AS x,
    y + CAST(round(k * cos(radians(az))) AS INT) AS y
  FROM steps
)
SELECT DISTINCT cov.scene_id, cov.x, cov.y
FROM cov JOIN pixels p ON p.scene_id = cov.scene_id AND p.x = cov.x AND p.y = cov.y
WHERE p.b8 < 2000
