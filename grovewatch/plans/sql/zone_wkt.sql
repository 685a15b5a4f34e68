WITH r AS (
  SELECT zone_id, name, geom,
    list_transform(geom, lambda poly: '(' || array_to_string(list_transform(poly, lambda ring:
      '(' || array_to_string(list_transform(
        CASE WHEN ring[1] = ring[len(ring)] THEN ring ELSE list_append(ring, ring[1]) END,
        lambda p: CAST(p[1] AS VARCHAR) || ' ' || CAST(p[2] AS VARCHAR)), ', ') || ')'), ', ') || ')') AS polys
  FROM zones
)
SELECT CAST(zone_id AS BIGINT) AS zone_id, name, 'MULTIPOLYGON (' || array_to_string(polys, ', ') || ')' AS wkt FROM r
