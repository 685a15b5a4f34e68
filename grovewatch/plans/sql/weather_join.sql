-- NaN is tested on the text form: DuckDB trusts Parquet statistics that list no NaN.
WITH p AS (
  SELECT zone_id, (lon_min + lon_max) / 2 AS lon, (lat_min + lat_max) / 2 AS lat FROM zones
),
lats AS (SELECT DISTINCT latitude FROM weather_grid),
lons AS (SELECT DISTINCT longitude FROM weather_grid),
cell AS (
  SELECT
    p.zone_id,
    (SELECT latitude FROM lats ORDER BY abs(latitude - p.lat), latitude DESC LIMIT 1) AS latitude,
    (SELECT longitude FROM lons ORDER BY abs(longitude - p.lon), longitude DESC LIMIT 1) AS longitude
  FROM p
),
w AS (
  SELECT DISTINCT ON (time, latitude, longitude) time, latitude, longitude,
    CASE WHEN lower(CAST(temperature AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE temperature END AS temperature, precipitation
  FROM weather_grid
),
d AS (
  SELECT c.zone_id, CAST(w.time AT TIME ZONE 'UTC' AS DATE) AS date,
    avg(w.temperature - 273.15) AS t, 1000 * sum(w.precipitation) AS pr
  FROM w JOIN cell c ON w.latitude = c.latitude AND w.longitude = c.longitude
  GROUP BY 1, 2
),
season AS (
SELECT CAST(zone_id AS BIGINT) AS zone_id, CAST(year(date) AS INT) AS year,
  sum(pr) AS rainfall_mm, avg(t) AS temp_mean_c,
  sum(CASE WHEN t IS NULL THEN NULL ELSE greatest(0, t - 10) END) AS gdd,
  count(*) AS n_days
FROM d WHERE month(date) BETWEEN 4 AND 10
GROUP BY 1, 2
)
SELECT CAST(p.province_id AS BIGINT) AS province_id, p.year, s.rainfall_mm, s.temp_mean_c, s.gdd
FROM phenology_store p LEFT JOIN season s ON s.zone_id = p.province_id AND s.year = p.year
WHERE p.index_name = 'NDVI'
