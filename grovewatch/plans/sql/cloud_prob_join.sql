WITH s AS (SELECT DISTINCT scene_id FROM scenes WHERE product = 'L2A' AND cloud_pct <= 60),
px AS (
  SELECT DISTINCT ON (scene_id, x, y) scene_id, x, y, date, b8
  FROM pixels WHERE scene_id IN (SELECT scene_id FROM s)
),
cp AS (SELECT DISTINCT ON (scene_id, x, y) scene_id, x, y, probability FROM cloud_prob)
SELECT px.scene_id, px.x, px.y, px.date, px.b8, cp.probability
FROM px JOIN cp USING (scene_id, x, y)
