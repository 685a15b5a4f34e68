SELECT date, CAST(ndvi AS DOUBLE) AS value FROM series_store WHERE province_id = 1 AND ndvi IS NOT NULL
