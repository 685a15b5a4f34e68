-- Raw and filled counts, date range and smoothed range and mean of each NDVI series.
-- Gap-filled NDVI with Savitzky-Golay smoothing (window 11, order 2). The
-- weights come from the orthogonal-polynomial form of the least-squares
-- projection on positions -5..5:
--   h(ti, tj) = 1/11 + ti*tj/110 + (ti^2 - 10)(tj^2 - 10)/858.
WITH p AS (
    SELECT province_id, date, avg(ndvi::DOUBLE) AS v
    FROM series_store WHERE ndvi IS NOT NULL GROUP BY 1, 2
), n AS (
    SELECT *, lead(date) OVER w AS d1, lead(v) OVER w AS v1
    FROM p WINDOW w AS (PARTITION BY province_id ORDER BY date)
), e AS (
    SELECT *, unnest(range(0, CASE WHEN d1 IS NULL THEN 1 ELSE least(d1 - date - 1, 30) + 1 END)) AS k
    FROM n
), f AS (
    SELECT province_id, (date + k::INTEGER) AS date,
           CASE WHEN k = 0 THEN v ELSE v + (v1 - v) * k / (d1 - date) END AS value
    FROM e
), w AS (
    SELECT *,
           row_number() OVER o - 1 AS rn,
           count(*) OVER (PARTITION BY province_id) AS n,
           list(value) OVER (PARTITION BY province_id ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS allv
    FROM f WINDOW o AS (PARTITION BY province_id ORDER BY date)
), g AS (
    SELECT *,
           CASE WHEN rn < 5 THEN 0 WHEN rn >= n - 5 THEN n - 11 ELSE rn - 5 END AS s,
           CASE WHEN rn < 5 THEN rn - 5 WHEN rn >= n - 5 THEN rn - n + 6 ELSE 0 END AS ti
    FROM w
), sm AS (
SELECT province_id, date, value,
       CASE WHEN n < 11 THEN value ELSE
           list_sum(list_transform(range(0, 11), lambda j:
               (1.0 / 11 + ti * (j - 5) / 110.0
                + (ti * ti - 10) * ((j - 5) * (j - 5) - 10) / 858.0) * allv[s + j + 1]))
       END AS value_smoothed
FROM g
), r AS (SELECT province_id, count(*) AS n_raw FROM series_store WHERE ndvi IS NOT NULL GROUP BY 1)
SELECT CAST(province_id AS BIGINT) AS province_id, r.n_raw, count(*) AS n_filled, min(date) AS first_date, max(date) AS last_date,
       min(value_smoothed) AS smoothed_min, max(value_smoothed) AS smoothed_max, avg(value_smoothed) AS smoothed_mean
FROM sm JOIN r USING (province_id) GROUP BY province_id, r.n_raw
