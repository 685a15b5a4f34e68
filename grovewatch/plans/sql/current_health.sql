WITH pts AS (
  SELECT province_id, date, CAST(ndvi AS DOUBLE) AS v FROM series_store
  WHERE ndvi IS NOT NULL AND date <= DATE '2023-06-15'
),
cur AS (SELECT province_id, arg_max(v, date) AS current_ndvi, max(date) AS cur_date FROM pts GROUP BY 1),
base AS (
  SELECT province_id, avg(v) AS m, stddev_samp(v) AS s, count(*) AS n FROM pts
  WHERE date >= DATE '2023-06-15' - INTERVAL 5 YEAR
    AND abs(dayofyear(date) - dayofyear(DATE '2023-06-15')) <= 7
  GROUP BY 1
),
j AS (
  SELECT CAST(r.id AS BIGINT) AS province_id, r.name AS province_name, cur.current_ndvi, cur.cur_date,
    base.m, base.s, coalesce(base.n, 0) AS n,
    CASE WHEN base.s <> 0 THEN (cur.current_ndvi - base.m) / base.s END AS z,
    CASE WHEN base.m <> 0 THEN 100 * (cur.current_ndvi - base.m) / base.m END AS pct
  FROM zone_registry r JOIN cur ON cur.province_id = r.id LEFT JOIN base ON base.province_id = r.id
)
SELECT province_id, province_name, current_ndvi, cur_date AS "current_date", m AS baseline_ndvi,
  s AS baseline_stddev, n AS n_observations, z AS z_score, pct AS pct_change,
  CASE WHEN z < -3 THEN 'critical' WHEN z < -2 THEN 'warning' WHEN z < -1 THEN 'fair' ELSE 'good' END AS health_status
FROM j
