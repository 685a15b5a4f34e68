SELECT CAST(row_number() OVER (ORDER BY ts, scene_id) AS INT) AS rank, scene_id, ts, cloud_pct
FROM (SELECT DISTINCT * FROM scenes WHERE product = 'L2A')
ORDER BY ts, scene_id
LIMIT 10
