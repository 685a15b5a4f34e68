WITH d AS (SELECT DISTINCT name FROM zones WHERE name IS NOT NULL),
top AS (SELECT coalesce(max(id), 0) AS m FROM zone_registry),
fresh AS (SELECT name FROM d WHERE name NOT IN (SELECT name FROM zone_registry WHERE name IS NOT NULL))
SELECT d.name, CAST(r.id AS BIGINT) AS id, false AS is_new FROM d JOIN zone_registry r USING (name)
UNION ALL
SELECT name, CAST((SELECT m FROM top) + row_number() OVER (ORDER BY name) AS BIGINT) AS id, true AS is_new FROM fresh
