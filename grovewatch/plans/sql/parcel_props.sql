WITH parts AS (
  SELECT parcel_id, unnest(string_split(coalesce(description, ''), ',')) AS part,
    generate_subscripts(string_split(coalesce(description, ''), ','), 1) AS pos
  FROM parcels
),
kv AS (
  SELECT parcel_id, pos, trim(split_part(part, '=', 1)) AS k, trim(substr(part, strpos(part, '=') + 1)) AS v
  FROM parts WHERE strpos(part, '=') > 0
),
last AS (SELECT parcel_id, k, arg_max(v, pos) AS v FROM kv GROUP BY parcel_id, k),
m AS (SELECT parcel_id, map_from_entries(list(struct_pack(k := k, v := v))) AS props FROM last GROUP BY parcel_id)
SELECT CAST(p.parcel_id AS BIGINT) AS parcel_id, coalesce(m.props, MAP {}) AS props,
  coalesce(p.name, 'unknown') AS name,
  CASE WHEN m.props['class'] IS NOT NULL AND m.props['class'] <> '' THEN m.props['class'] ELSE 'Unknown' END AS class
FROM parcels p LEFT JOIN m USING (parcel_id)
