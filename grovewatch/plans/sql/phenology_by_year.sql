-- Season record per year (1 April to 31 October, 20 rows at least) of the smoothed NDVI series.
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
), cut AS (
    SELECT province_id, CAST(year(date) AS INTEGER) AS year, date, value_smoothed FROM sm
    WHERE month(date) * 100 + day(date) BETWEEN 401 AND 1031 AND year(date) BETWEEN 2019 AND 2024
), cut20 AS (
    SELECT * FROM cut WHERE (province_id, year) IN (SELECT province_id, year FROM cut GROUP BY 1, 2 HAVING count(*) >= 20)
), st AS (
    SELECT province_id, year, min(value_smoothed) AS mn, max(value_smoothed) AS mx, count(*) AS cnt,
           sum(value_smoothed) - (arg_min(value_smoothed, date) + arg_max(value_smoothed, date)) / 2 AS integral_auc
    FROM cut20 GROUP BY province_id, year
), j AS (
    SELECT a.*, b.mn, b.mx FROM cut20 a JOIN st b ON a.province_id = b.province_id AND a.year = b.year
), pk AS (
    SELECT province_id, year, min(date) FILTER (WHERE value_smoothed = mx) AS peak_date,
           min(date) FILTER (WHERE value_smoothed >= mn + 0.2 * (mx - mn)) AS greenup_date
    FROM j GROUP BY province_id, year
), se AS (
    SELECT a.province_id, a.year,
           min(a.date) FILTER (WHERE a.date > b.peak_date AND a.value_smoothed <= a.mn + 0.8 * (a.mx - a.mn)) AS senescence_date
    FROM j a JOIN pk b ON a.province_id = b.province_id AND a.year = b.year GROUP BY a.province_id, a.year
)
SELECT CAST(st.province_id AS BIGINT) AS province_id, st.year,
       pk.greenup_date, pk.peak_date, st.mx AS peak_value, se.senescence_date,
       CAST(se.senescence_date - pk.greenup_date AS INTEGER) AS season_length_days,
       st.integral_auc, st.mn AS min_value, st.mx AS max_value
FROM st JOIN pk USING (province_id, year) JOIN se USING (province_id, year)
