SELECT scene_id, CAST(floor(x / 10) AS INT) AS bx, CAST(floor(y / 10) AS INT) AS "by",
  avg(b4) AS b4, avg(b8) AS b8, count(*) AS n_cells
FROM (SELECT DISTINCT ON (scene_id, x, y) scene_id, x, y, b4, b8 FROM pixels)
GROUP BY 1, 2, 3
