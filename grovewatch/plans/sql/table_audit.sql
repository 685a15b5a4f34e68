WITH reg AS (SELECT id FROM zone_registry)
SELECT 'zone_registry' AS table_name, 'rows' AS rule, count(*) AS n FROM zone_registry
UNION ALL SELECT 'zone_registry', 'not_null_name', count(*) FILTER (WHERE name IS NULL) FROM zone_registry
UNION ALL SELECT 'zone_registry', 'unique', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM zone_registry GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'series_store', 'rows', count(*) FROM series_store
UNION ALL SELECT 'series_store', 'not_null_province_id', count(*) FILTER (WHERE province_id IS NULL) FROM series_store
UNION ALL SELECT 'series_store', 'not_null_date', count(*) FILTER (WHERE date IS NULL) FROM series_store
UNION ALL SELECT 'series_store', 'unique', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM series_store GROUP BY province_id, date HAVING count(*) > 1)
UNION ALL SELECT 'series_store', 'orphan', count(*) FILTER (WHERE province_id NOT IN (SELECT id FROM reg)) FROM series_store
UNION ALL SELECT 'phenology_store', 'rows', count(*) FROM phenology_store
UNION ALL SELECT 'phenology_store', 'not_null_province_id', count(*) FILTER (WHERE province_id IS NULL) FROM phenology_store
UNION ALL SELECT 'phenology_store', 'not_null_year', count(*) FILTER (WHERE year IS NULL) FROM phenology_store
UNION ALL SELECT 'phenology_store', 'not_null_index_name', count(*) FILTER (WHERE index_name IS NULL) FROM phenology_store
UNION ALL SELECT 'phenology_store', 'unique', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM phenology_store GROUP BY province_id, year, index_name HAVING count(*) > 1)
UNION ALL SELECT 'phenology_store', 'orphan', count(*) FILTER (WHERE province_id NOT IN (SELECT id FROM reg)) FROM phenology_store
