WITH z AS (SELECT lon_min, lon_max, lat_min, lat_max FROM zones WHERE zone_id = 1)
SELECT DISTINCT s.scene_id, s.tile, s.ts, s.date, s.cloud_pct, s.sun_azimuth, s.sun_zenith
FROM scenes s, z
WHERE s.product = 'L2A' AND s.date >= DATE '2023-04-01' AND s.date < DATE '2023-10-01' AND s.cloud_pct < 20
  AND s.lon_min <= z.lon_max AND s.lon_max >= z.lon_min AND s.lat_min <= z.lat_max AND s.lat_max >= z.lat_min
