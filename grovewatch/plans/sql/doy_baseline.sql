-- NDVI mean, population std and count within 7 days of the day of year of
-- 2023-06-15 over the 1825 days before it.
SELECT province_id,
       avg(ndvi::DOUBLE) AS baseline_mean,
       stddev_pop(ndvi::DOUBLE) AS baseline_std,
       count(*) AS n
FROM series_store
WHERE ndvi IS NOT NULL
  AND date >= DATE '2023-06-15' - 1825
  AND date < DATE '2023-06-15'
  AND abs(dayofyear(date) - dayofyear(DATE '2023-06-15')) <= 7
GROUP BY province_id
