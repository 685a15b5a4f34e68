-- Clear pixels of stable groves take the place of the pixel table in the production series.
WITH groves AS (SELECT x, y FROM {{stable_mask}} WHERE mask = 1),
clear AS (SELECT * FROM {{preprocess_scenes}} WHERE clear AND (x, y) IN (SELECT x, y FROM groves)),
daily AS (WITH pixels AS (SELECT * FROM clear) SELECT * FROM {{season_zone_series}}),
inside AS (SELECT * FROM {{pixel_zone_join}}),
seen AS (
  SELECT i.zone_id, p.date, b2, b4, b5, b8 FROM clear p JOIN inside i USING (x, y)
  WHERE p.date >= DATE '2019-04-01' AND p.date < DATE '2024-10-31'
    AND p.scene_id IN (SELECT scene_id FROM scenes WHERE cloud_pct < 30)
),
dates AS (
  SELECT zone_id, 'NDVI' AS index_name, date FROM seen WHERE (b8 - b4) / NULLIF(b8 + b4, 0) IS NOT NULL
  UNION SELECT zone_id, 'NDRE', date FROM seen WHERE (b8 - b5) / NULLIF(b8 + b5, 0) IS NOT NULL
  UNION SELECT zone_id, 'EVI', date FROM seen WHERE (b8 - b4) / NULLIF(b8 + 6 * b4 - 7.5 * b2 + 1, 0) IS NOT NULL
),
n AS (
  SELECT zone_id, index_name, year(date) AS year, count(*) AS n_dates FROM dates
  WHERE month(date) BETWEEN 4 AND 10 GROUP BY ALL
),
cut AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM daily WHERE month(date) BETWEEN 4 AND 10),
st AS (
  SELECT zone_id, index_name, year, min(value_smoothed) AS lo, max(value_smoothed) AS hi,
    sum(value_smoothed) - (arg_min(value_smoothed, date) + arg_max(value_smoothed, date)) / 2 AS integral_auc
  FROM cut GROUP BY ALL HAVING count(*) >= 20
),
pk AS (
  SELECT zone_id, index_name, year, min(date) FILTER (WHERE value_smoothed = hi) AS peak_date,
    min(date) FILTER (WHERE value_smoothed >= lo + 0.2 * (hi - lo)) AS greenup_date
  FROM cut JOIN st USING (zone_id, index_name, year) GROUP BY ALL
),
se AS (
  SELECT zone_id, index_name, year,
    min(date) FILTER (WHERE date > peak_date AND value_smoothed <= lo + 0.8 * (hi - lo)) AS senescence_date
  FROM cut JOIN st USING (zone_id, index_name, year) JOIN pk USING (zone_id, index_name, year) GROUP BY ALL
)
SELECT zone_id, index_name, year, coalesce(n_dates, 0) AS n_dates, greenup_date, peak_date, hi AS peak_value, senescence_date,
  CAST(senescence_date - greenup_date AS INTEGER) AS season_length_days, integral_auc, lo AS min_value, hi AS max_value
FROM st JOIN pk USING (zone_id, index_name, year) JOIN se USING (zone_id, index_name, year)
LEFT JOIN n USING (zone_id, index_name, year)
