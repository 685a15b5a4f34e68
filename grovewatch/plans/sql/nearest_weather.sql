WITH p AS (
  SELECT zone_id, (lon_min + lon_max) / 2 AS lon, (lat_min + lat_max) / 2 AS lat FROM zones
),
lats AS (SELECT DISTINCT latitude FROM weather_grid),
lons AS (SELECT DISTINCT longitude FROM weather_grid)
SELECT
  CAST(p.zone_id AS BIGINT) AS zone_id,
  (SELECT latitude FROM lats ORDER BY abs(latitude - p.lat), latitude DESC LIMIT 1) AS latitude,
  (SELECT longitude FROM lons ORDER BY abs(longitude - p.lon), longitude DESC LIMIT 1) AS longitude
FROM p
