-- Non-null NDVI values of one registered zone by date.
SELECT s.date, s.ndvi::DOUBLE AS value
FROM series_store s
JOIN zone_registry r ON s.province_id = r.id
WHERE r.name = 'Karıskar' AND s.ndvi IS NOT NULL
