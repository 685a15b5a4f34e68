WITH s AS (SELECT * FROM series_store WHERE province_id IN (SELECT id FROM zone_registry)),
u AS (
  SELECT province_id, 'NDVI' AS index_name, date, ndvi AS value FROM s
  UNION ALL SELECT province_id, 'NDRE', date, ndre FROM s
  UNION ALL SELECT province_id, 'EVI', date, evi FROM s
  UNION ALL SELECT province_id, 'GNDVI', date, gndvi FROM s
  UNION ALL SELECT province_id, 'MSAVI2', date, msavi2 FROM s
)
SELECT CAST(province_id AS BIGINT) AS province_id, index_name, date, CAST(value AS DOUBLE) AS value
FROM u WHERE value IS NOT NULL
