-- NaN is tested on the text form: DuckDB trusts Parquet statistics that list no NaN.
SELECT DISTINCT ON (time, latitude, longitude) time, latitude, longitude,
  CASE WHEN lower(CAST(temperature AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE temperature END AS temperature,
  CASE WHEN lower(CAST(precipitation AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE precipitation END AS precipitation
FROM weather_grid
WHERE year(time AT TIME ZONE 'UTC') IN (2019, 2020, 2021, 2022, 2023, 2024)
  AND hour(time AT TIME ZONE 'UTC') IN (0, 12) AND minute(time AT TIME ZONE 'UTC') = 0
  AND longitude BETWEEN 26.0 AND 29.5 AND latitude BETWEEN 36.5 AND 40.5
