WITH sel AS (SELECT DISTINCT scene_id FROM scenes WHERE product = 'L2A' AND cloud_pct <= 60),
px AS (
  SELECT DISTINCT ON (scene_id, x, y) scene_id, date, x, y, b2, b3, b4, b5, b6, b7, b8, b8a, b11, b12
  FROM pixels WHERE scene_id IN (SELECT scene_id FROM sel)
),
cp AS (SELECT DISTINCT ON (scene_id, x, y) scene_id, x, y, probability FROM cloud_prob),
base AS (SELECT px.*, cp.probability FROM px JOIN cp USING (scene_id, x, y)),
s AS (
  SELECT DISTINCT ON (scene_id) scene_id, sun_azimuth AS az,
    CAST(round(200 * tan(sun_zenith * 3.14159 / 180)) AS INT) AS d
  FROM scenes
  WHERE product = 'L2A' AND sun_azimuth IS NOT NULL AND sun_zenith IS NOT NULL
),
c AS (SELECT DISTINCT scene_id, x, y FROM cloud_prob WHERE probability > 50),
steps AS (SELECT c.scene_id, c.x, c.y, s.az, unnest(range(0, s.d + 1)) AS k FROM c JOIN s USING (scene_id)),
cov AS (
  SELECT DISTINCT scene_id,
    x - CAST(round(k * sin(radians(az))) AS INT) AS x,
    y + CAST(round(k * cos(radians(az))) AS INT) AS y
  FROM steps
),
m AS (
  SELECT b.*, coalesce(b.b8 < 2000 AND cov.scene_id IS NOT NULL, false) AS shadow
  FROM base b LEFT JOIN cov USING (scene_id, x, y)
),
f AS (SELECT *, probability < 40 AND NOT shadow AS clear FROM m),
masked AS (SELECT * FROM f),
before AS (SELECT count(*) AS n FROM sel),
valid AS (
  SELECT count(*) AS n FROM px
  WHERE b2 IS NOT NULL AND b3 IS NOT NULL AND b4 IS NOT NULL AND b5 IS NOT NULL AND b6 IS NOT NULL
    AND b7 IS NOT NULL AND b8 IS NOT NULL AND b8a IS NOT NULL AND b11 IS NOT NULL AND b12 IS NOT NULL
)
SELECT before.n AS scenes_before,
  (SELECT count(DISTINCT scene_id) FROM masked) AS scenes_after,
  before.n - (SELECT count(DISTINCT scene_id) FROM masked) AS scenes_removed,
  CASE WHEN before.n = 0 THEN NULL
       ELSE 100.0 * (before.n - (SELECT count(DISTINCT scene_id) FROM masked)) / before.n END AS pct_removed,
  valid.n AS valid_pixels_before,
  (SELECT count(*) FROM masked WHERE clear) AS clear_pixels_after
FROM before, valid
