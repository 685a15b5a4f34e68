WITH p AS (
  SELECT DISTINCT ON (scene_id, x, y) scene_id, x, y,
    CAST(b2 AS DOUBLE) AS b2, CAST(b3 AS DOUBLE) AS b3, CAST(b4 AS DOUBLE) AS b4,
    CAST(b5 AS DOUBLE) AS b5, CAST(b8 AS DOUBLE) AS b8
  FROM pixels
)
SELECT scene_id, x, y,
  (b8 - b4) / NULLIF(b8 + b4, 0) AS ndvi,
  (b8 - b5) / NULLIF(b8 + b5, 0) AS ndre,
  2.5 * (b8 - b4) / NULLIF(b8 + 6 * b4 - 7.5 * b2 + 1, 0) AS evi,
  (b8 - b3) / NULLIF(b8 + b3, 0) AS gndvi,
  CASE WHEN (2 * b8 + 1) * (2 * b8 + 1) - 8 * (b8 - b4) >= 0
       THEN (2 * b8 + 1 - sqrt((2 * b8 + 1) * (2 * b8 + 1) - 8 * (b8 - b4))) / 2 END AS msavi2,
  b8 / NULLIF(b3, 0) - 1 AS gcvi
FROM p
