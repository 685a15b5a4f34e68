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
masked AS (SELECT * FROM f WHERE clear AND date >= DATE '2023-04-01' AND date < DATE '2023-10-31'),
per AS (
  SELECT *, DATE '2023-04-01' + CAST(10 * floor(datediff('day', DATE '2023-04-01', date) / 10) AS INT) AS period_start
  FROM masked
),
spine AS (
  SELECT DATE '2023-04-01' + CAST(10 * k AS INTEGER) AS period_start,
    least(DATE '2023-04-01' + CAST(10 * k + 10 AS INTEGER), DATE '2023-10-31') AS period_end
  FROM range(0, CAST(ceil((DATE '2023-10-31' - DATE '2023-04-01') / 10.0) AS BIGINT)) t(k)
)
SELECT period_start, period_end FROM spine
WHERE period_start NOT IN (SELECT DISTINCT period_start FROM per)
