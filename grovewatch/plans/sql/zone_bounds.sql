WITH v AS (
  SELECT zone_id, unnest(flatten(flatten(geom))) AS p FROM zones
),
b AS (
  SELECT zone_id, min(p[1]) AS lon_min, max(p[1]) AS lon_max, min(p[2]) AS lat_min, max(p[2]) AS lat_max
  FROM v GROUP BY zone_id
),
f AS (
  SELECT zone_id, unnest(geom[1][1]) AS p FROM zones
),
c AS (
  SELECT zone_id, (min(p[1]) + max(p[1])) / 2 AS centre_lon, (min(p[2]) + max(p[2])) / 2 AS centre_lat
  FROM f GROUP BY zone_id
),
one AS (
  SELECT CAST(b.zone_id AS BIGINT) AS zone_id, lon_min, lon_max, lat_min, lat_max, centre_lon, centre_lat,
    CAST(trunc((lon_max - lon_min) * (lat_max - lat_min) * 1e6) AS BIGINT) AS bbox_area_ha
  FROM b JOIN c USING (zone_id)
),
allz AS (
  SELECT CAST(NULL AS BIGINT) AS zone_id, min(lon_min) AS lon_min, max(lon_max) AS lon_max,
    min(lat_min) AS lat_min, max(lat_max) AS lat_max
  FROM b
)
SELECT * FROM one
UNION ALL
SELECT zone_id, lon_min, lon_max, lat_min, lat_max, (lon_min + lon_max) / 2, (lat_min + lat_max) / 2,
  CAST(trunc((lon_max - lon_min) * (lat_max - lat_min) * 1e6) AS BIGINT)
FROM allz
