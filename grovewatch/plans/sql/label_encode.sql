SELECT region, CAST(row_number() OVER (ORDER BY region) - 1 AS INT) AS code
FROM (SELECT DISTINCT region FROM zones WHERE region IS NOT NULL)
