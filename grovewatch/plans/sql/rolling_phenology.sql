SELECT r.name AS province_name, CAST(p.province_id AS BIGINT) AS province_id, p.year, p.index_name,
  CAST(p.peak_value AS DOUBLE) AS peak_value, p.season_length_days,
  avg(CAST(p.peak_value AS DOUBLE)) OVER w AS peak_value_5yr_avg,
  avg(p.season_length_days) OVER w AS season_length_5yr_avg
FROM phenology_store p JOIN zone_registry r ON r.id = p.province_id
WINDOW w AS (PARTITION BY p.province_id, p.index_name ORDER BY p.year ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
