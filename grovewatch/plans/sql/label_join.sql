SELECT CAST(s.province_id AS BIGINT) AS province_id, s.year, s.peak_value, p.production_tonnes, p.source
FROM phenology_store s
JOIN zone_registry r ON r.id = s.province_id
LEFT JOIN production p ON p.province = r.name AND p.year = s.year
WHERE s.index_name = 'NDVI'
