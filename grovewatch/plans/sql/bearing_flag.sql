SELECT y.year, b.classification,
  CAST(CASE WHEN b.classification = 'on' THEN 1 ELSE 0 END AS INT) AS flag,
  CASE WHEN (y.year - 2024) % 2 = 0 THEN 'on' ELSE 'off' END AS parity_class
FROM (SELECT DISTINCT year FROM production) y
LEFT JOIN bearing_cycle b ON b.year = y.year
