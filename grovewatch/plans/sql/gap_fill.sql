-- Daily linear gap fill of NDVI, at most 30 filled days per gap.
WITH p AS (
    SELECT province_id, date, avg(ndvi::DOUBLE) AS v
    FROM series_store WHERE ndvi IS NOT NULL GROUP BY 1, 2
), n AS (
    SELECT *, lead(date) OVER w AS d1, lead(v) OVER w AS v1
    FROM p WINDOW w AS (PARTITION BY province_id ORDER BY date)
), e AS (
    SELECT *, unnest(range(0, CASE WHEN d1 IS NULL THEN 1 ELSE least(d1 - date - 1, 30) + 1 END)) AS k
    FROM n
)
SELECT province_id,
       (date + k::INTEGER) AS date,
       CASE WHEN k = 0 THEN v ELSE v + (v1 - v) * k / (d1 - date) END AS value
FROM e
