-- NDVI statistics per zone and year over April to October inclusive.
SELECT province_id,
       year(date) AS year,
       avg(ndvi::DOUBLE) AS mean,
       max(ndvi::DOUBLE) AS max,
       min(ndvi::DOUBLE) AS min,
       stddev_samp(ndvi::DOUBLE) AS std,
       min(date) AS first_date,
       max(date) AS last_date,
       count(*) AS count
FROM series_store
WHERE ndvi IS NOT NULL AND month(date) BETWEEN 4 AND 10
GROUP BY 1, 2
