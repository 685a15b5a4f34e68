WITH rows_ AS (SELECT DISTINCT province_id, year FROM phenology_store WHERE index_name = 'NDVI'),
named AS (SELECT r.*, z.name FROM rows_ r LEFT JOIN zone_registry z ON z.id = r.province_id),
lab AS (SELECT DISTINCT trim(province) AS name, year FROM production WHERE production_tonnes IS NOT NULL AND NOT isnan(production_tonnes)),
j AS (
  SELECT n.*, b.classification, l.name IS NOT NULL AS labelled
  FROM named n LEFT JOIN bearing_cycle b USING (year) LEFT JOIN lab l ON l.name = n.name AND l.year = n.year
)
SELECT count(DISTINCT province_id) AS n_zones, count(DISTINCT year) AS n_years, count(*) AS n_rows,
  count(*) FILTER (WHERE classification = 'on') AS n_on, count(*) FILTER (WHERE classification = 'off') AS n_off,
  count(*) FILTER (WHERE labelled) AS n_labelled, count(*) FILTER (WHERE NOT labelled) AS n_unlabelled
FROM j
