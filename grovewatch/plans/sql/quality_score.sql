WITH s AS (
  SELECT province_id, year, CAST(peak_value AS DOUBLE) AS p, season_length_days AS l, greenup_date AS g
  FROM phenology_store WHERE index_name = 'NDVI'
),
e AS (
  SELECT *, list_filter(list(p) OVER (PARTITION BY province_id ORDER BY year ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
                        lambda q: q > 0) AS pos
  FROM s
),
c AS (
  SELECT *, CASE WHEN len(pos) >= 3 THEN
      sqrt(list_sum(list_transform(pos, lambda q: (q - list_avg(pos)) * (q - list_avg(pos)))) / len(pos)) / list_avg(pos)
    END AS cv
  FROM e
),
sc AS (
  SELECT province_id, year, cv,
    CASE WHEN p >= 0.7 THEN 40.0 WHEN p >= 0.6 THEN 30 + 100 * (p - 0.6) WHEN p >= 0.5 THEN 20 + 100 * (p - 0.5)
         WHEN p >= 0.4 THEN 10 + 100 * (p - 0.4) ELSE greatest(0, 25 * p) END AS peak_score,
    CASE WHEN coalesce(l, 0) >= 180 THEN 30.0 WHEN l >= 150 THEN 25 + (l - 150) / 6.0 WHEN l >= 120 THEN 20 + (l - 120) / 6.0
         WHEN l >= 90 THEN 10 + (l - 90) / 3.0 ELSE greatest(0, coalesce(l, 0) / 9.0) END AS length_score,
    CASE WHEN cv IS NULL THEN 0.0 WHEN cv < 0.10 THEN 20.0 WHEN cv < 0.15 THEN 15.0 WHEN cv < 0.20 THEN 10.0 ELSE 5.0 END AS stability_score,
    CASE WHEN g IS NULL THEN 0.0 WHEN dayofyear(g) <= 105 THEN 10.0 WHEN dayofyear(g) <= 120 THEN 8.0
         WHEN dayofyear(g) <= 135 THEN 5.0 ELSE 2.0 END AS greenup_score
  FROM c
),
t AS (SELECT *, CAST(round_even(peak_score + length_score + stability_score + greenup_score, 0) AS INTEGER) AS total FROM sc)
SELECT CAST(province_id AS BIGINT) AS province_id, year, peak_score, length_score, stability_score, greenup_score, cv, total,
  CASE WHEN total >= 95 THEN 'A+' WHEN total >= 90 THEN 'A' WHEN total >= 85 THEN 'A-' WHEN total >= 80 THEN 'B+'
       WHEN total >= 75 THEN 'B' WHEN total >= 70 THEN 'B-' WHEN total >= 65 THEN 'C+' WHEN total >= 60 THEN 'C'
       WHEN total >= 55 THEN 'C-' WHEN total >= 50 THEN 'D' ELSE 'F' END AS grade,
  CASE WHEN total >= 95 THEN 'Exceptional' WHEN total >= 85 THEN 'Excellent' WHEN total >= 75 THEN 'Very Good'
       WHEN total >= 65 THEN 'Good' WHEN total >= 55 THEN 'Fair' WHEN total >= 50 THEN 'Below Average' ELSE 'Poor' END AS badge
FROM t
