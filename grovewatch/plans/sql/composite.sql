WITH s AS (
  SELECT DISTINCT scene_id FROM scenes
  WHERE product = 'L2A' AND cloud_pct < 20 AND date >= DATE '2024-04-01' AND date <= DATE '2024-09-30'
),
px AS (
  SELECT DISTINCT ON (p.scene_id, x, y) p.scene_id, x, y, b2, b4, b8
  FROM pixels p JOIN s USING (scene_id)
  WHERE p.date >= DATE '2024-04-01' AND p.date <= DATE '2024-09-30'
)
SELECT x, y, median(b2) AS b2, median(b4) AS b4, median(b8) AS b8 FROM px GROUP BY x, y
