WITH pts AS (SELECT province_id, date, CAST(ndvi AS DOUBLE) AS v FROM series_store WHERE ndvi IS NOT NULL),
h AS (
  SELECT a.province_id, a.date, a.v, count(*) AS n, avg(b.v) AS m, stddev_pop(b.v) AS s
  FROM pts a JOIN pts b ON a.province_id = b.province_id
    AND b.date >= a.date - 1825 AND b.date < a.date
    AND abs(dayofyear(b.date) - dayofyear(a.date)) <= 7
  GROUP BY 1, 2, 3
),
z AS (SELECT *, (v - m) / s AS z FROM h WHERE n >= 5 AND s <> 0)
SELECT CAST(province_id AS BIGINT) AS province_id, date,
  CASE WHEN z < -3 THEN 'critical' WHEN z < -2 THEN 'warning' ELSE 'fair' END AS severity,
  'low_ndvi' AS anomaly_type, 'NDVI' AS index_name, v AS current_value, m AS baseline_value, z AS z_score
FROM z WHERE z < -1
