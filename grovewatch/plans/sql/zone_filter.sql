SELECT CAST(zone_id AS BIGINT) AS province_id, name AS province_name, area_ha
FROM zones WHERE lower(trim(region)) = 'aegean'
