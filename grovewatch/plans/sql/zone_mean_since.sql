-- Mean NDVI per registered zone name since 2023-01-01.
SELECT r.name, avg(s.ndvi::DOUBLE) AS mean_ndvi
FROM series_store s
JOIN zone_registry r ON s.province_id = r.id
WHERE s.date >= DATE '2023-01-01' AND s.ndvi IS NOT NULL
GROUP BY r.name
