-- Newest non-null NDVI row per zone.
SELECT province_id, date, ndvi
FROM (
    SELECT province_id, date, ndvi,
           row_number() OVER (PARTITION BY province_id ORDER BY date DESC) AS rn
    FROM series_store
    WHERE ndvi IS NOT NULL
)
WHERE rn = 1
