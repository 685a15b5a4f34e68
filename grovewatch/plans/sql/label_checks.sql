WITH z AS (
  SELECT zone_id, lower(translate(trim(name), 'çğıöşüÇĞİÖŞÜ', 'cgiosuCGIOSU')) AS k FROM zones
),
p AS (SELECT DISTINCT province, year, source, production_tonnes AS v FROM production WHERE production_tonnes IS NOT NULL),
pz AS (
  SELECT z.zone_id, p.year, p.source, p.v FROM p
  JOIN z ON z.k = lower(translate(trim(p.province), 'çğıöşüÇĞİÖŞÜ', 'cgiosuCGIOSU'))
),
disagree AS (
  SELECT DISTINCT a.zone_id, a.year, 'source_disagreement' AS "check", a.source AS source_a, b.source AS source_b
  FROM pz a JOIN pz b ON a.zone_id = b.zone_id AND a.year = b.year AND a.source < b.source
  WHERE abs(a.v - b.v) > 0.1 * greatest(abs(a.v), abs(b.v))
),
swing AS (
  SELECT DISTINCT a.zone_id, a.year, 'large_change' AS "check", a.source AS source_a, CAST(NULL AS VARCHAR) AS source_b
  FROM pz a JOIN pz b ON a.zone_id = b.zone_id AND a.source = b.source AND b.year = a.year - 1
  WHERE abs(a.v - b.v) > 0.5 * abs(b.v)
),
span AS (SELECT zone_id, min(year) AS y0, max(year) AS y1 FROM pz GROUP BY zone_id),
allyears AS (SELECT zone_id, unnest(range(y0, y1 + 1)) AS year FROM span),
missing AS (
  SELECT zone_id, CAST(year AS INTEGER) AS year, 'missing_year' AS "check", CAST(NULL AS VARCHAR) AS source_a,
    CAST(NULL AS VARCHAR) AS source_b
  FROM allyears a WHERE NOT EXISTS (SELECT 1 FROM pz WHERE pz.zone_id = a.zone_id AND pz.year = a.year)
)
SELECT CAST(zone_id AS BIGINT) AS zone_id, year, "check", source_a, source_b FROM disagree
UNION ALL SELECT CAST(zone_id AS BIGINT), year, "check", source_a, source_b FROM swing
UNION ALL SELECT CAST(zone_id AS BIGINT), year, "check", source_a, source_b FROM missing
