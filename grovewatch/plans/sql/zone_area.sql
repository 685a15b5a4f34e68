-- Area on the WGS84 ellipsoid (a = 6378137 m, f = 1/298.257223563) with geodesic edges: latitudes become
-- authalic ones, and each edge adds the spherical excess between it and the equator; outer rings minus holes.
WITH shape AS (SELECT 1 / 298.257223563 AS f),
ell AS (SELECT sqrt(f * (2 - f)) AS e FROM shape),
pole AS (SELECT e, (1 - e * e) * (1 / (1 - e * e) - ln((1 - e) / (1 + e)) / (2 * e)) AS qp FROM ell),
poly AS (
  SELECT zone_id, unnest(geom) AS poly, generate_subscripts(geom, 1) AS pi FROM zones
),
ring AS (
  SELECT zone_id, pi, unnest(poly) AS ring, generate_subscripts(poly, 1) AS ri FROM poly
),
closed AS (
  SELECT zone_id, pi, ri, CASE WHEN ring[1] = ring[len(ring)] THEN ring ELSE list_append(ring, ring[1]) END AS r
  FROM ring
),
vertex AS (SELECT zone_id, pi, ri, r, unnest(range(1, len(r) + 1)) AS i FROM closed),
authalic AS (
  SELECT zone_id, pi, ri, i, radians(r[i][1]) AS lam, sin(radians(r[i][2])) AS s, e, qp FROM vertex, pole
),
half AS (
  SELECT zone_id, pi, ri, i, lam, qp,
    tan(asin((1 - e * e) * (s / (1 - e * e * s * s) - ln((1 - e * s) / (1 + e * s)) / (2 * e)) / qp) / 2) AS t
  FROM authalic
),
edge AS (
  SELECT zone_id, pi, ri, qp, t, lead(t) OVER w AS t2, lead(lam) OVER w - lam AS dl
  FROM half WINDOW w AS (PARTITION BY zone_id, pi, ri ORDER BY i)
),
rings AS (
  SELECT zone_id, pi, ri,
    abs(sum(2 * atan2(tan(dl / 2) * (t + t2), 1 + t * t2))) * 6378137.0 * 6378137.0 * any_value(qp) / 2 AS m2
  FROM edge WHERE dl IS NOT NULL GROUP BY zone_id, pi, ri
)
SELECT CAST(z.zone_id AS BIGINT) AS zone_id,
  (SELECT sum(CASE WHEN ri = 1 THEN m2 ELSE -m2 END) FROM rings WHERE rings.zone_id = z.zone_id) / 10000 AS area_ha,
  z.area_ha AS published_area_ha
FROM zones z
