-- The season table after upserting the production run's yearly records.
WITH poly AS (SELECT zone_id, unnest(geom) AS poly FROM zones),
ring AS (SELECT zone_id, unnest(poly) AS ring FROM poly),
closed AS (
  SELECT zone_id, CASE WHEN ring[1] = ring[len(ring)] THEN ring ELSE list_append(ring, ring[1]) END AS r
  FROM ring
),
idx AS (SELECT zone_id, r, unnest(range(1, len(r))) AS i FROM closed),
edges AS (
  SELECT zone_id, r[i][1] AS lon1, r[i][2] AS lat1, r[i + 1][1] AS lon2, r[i + 1][2] AS lat2
  FROM idx WHERE r[i][2] <> r[i + 1][2]
),
cells AS (
  SELECT DISTINCT x, y, 26.35 + 0.001 * (x + 0.5) AS cx, 39.9 - 0.001 * (y + 0.5) AS cy FROM pixels
),
hits AS (
  SELECT e.zone_id, c.x, c.y
  FROM cells c JOIN edges e ON (e.lat1 > c.cy) <> (e.lat2 > c.cy)
  WHERE c.cx < e.lon1 + (c.cy - e.lat1) * (e.lon2 - e.lon1) / (e.lat2 - e.lat1)
),
inside AS (SELECT zone_id, x, y FROM hits GROUP BY zone_id, x, y HAVING count(*) % 2 = 1),
s AS (
  SELECT DISTINCT scene_id, lon_min, lon_max, lat_min, lat_max FROM scenes
  WHERE product = 'L2A' AND cloud_pct < 30 AND date >= DATE '2019-04-01' AND date < DATE '2024-10-31'
),
sz AS (
  SELECT DISTINCT s.scene_id, z.zone_id FROM s JOIN zones z
    ON s.lon_min <= z.lon_max AND s.lon_max >= z.lon_min AND s.lat_min <= z.lat_max AND s.lat_max >= z.lat_min
),
px AS (
  SELECT DISTINCT ON (scene_id, x, y) scene_id, date, x, y,
    CAST(b2 AS DOUBLE) AS b2, CAST(b3 AS DOUBLE) AS b3, CAST(b4 AS DOUBLE) AS b4, CAST(b5 AS DOUBLE) AS b5, CAST(b8 AS DOUBLE) AS b8
  FROM pixels WHERE scene_id IN (SELECT scene_id FROM s) AND date >= DATE '2019-04-01' AND date < DATE '2024-10-31'
),
v AS (
  SELECT i.zone_id, px.scene_id, px.date,
    (b8 - b4) / NULLIF(b8 + b4, 0) AS NDVI,
    (b8 - b5) / NULLIF(b8 + b5, 0) AS NDRE,
    2.5 * (b8 - b4) / NULLIF(b8 + 6 * b4 - 7.5 * b2 + 1, 0) AS EVI
  FROM px JOIN inside i USING (x, y) JOIN sz ON sz.scene_id = px.scene_id AND sz.zone_id = i.zone_id
),
long AS (
  SELECT zone_id, scene_id, date, 'NDVI' AS index_name, NDVI AS value FROM v
  UNION ALL SELECT zone_id, scene_id, date, 'NDRE' AS index_name, NDRE AS value FROM v
  UNION ALL SELECT zone_id, scene_id, date, 'EVI' AS index_name, EVI AS value FROM v
),
raw AS (
  SELECT zone_id, index_name, scene_id, min(date) AS date, avg(value) AS value
  FROM long WHERE value IS NOT NULL GROUP BY zone_id, index_name, scene_id
),
gated AS (
  SELECT * FROM raw
  WHERE (zone_id, index_name) IN (SELECT zone_id, index_name FROM raw GROUP BY 1, 2 HAVING count(*) >= 10)
),
p AS (SELECT zone_id, index_name, date, avg(value) AS v FROM gated GROUP BY 1, 2, 3),
n AS (
  SELECT *, lead(date) OVER w AS d1, lead(v) OVER w AS v1
  FROM p WINDOW w AS (PARTITION BY zone_id, index_name ORDER BY date)
),
e AS (
  SELECT *, unnest(range(0, CASE WHEN d1 IS NULL THEN 1 ELSE least(d1 - date - 1, 30) + 1 END)) AS k FROM n
),
f AS (
  SELECT zone_id, index_name, (date + k::INTEGER) AS date,
         CASE WHEN k = 0 THEN v ELSE v + (v1 - v) * k / (d1 - date) END AS value
  FROM e
),
w AS (
  SELECT *,
         row_number() OVER o - 1 AS rn,
         count(*) OVER (PARTITION BY zone_id, index_name) AS cnt,
         list(value) OVER (PARTITION BY zone_id, index_name ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS allv
  FROM f WINDOW o AS (PARTITION BY zone_id, index_name ORDER BY date)
),
g AS (
  SELECT *,
         CASE WHEN rn < 5 THEN 0 WHEN rn >= cnt - 5 THEN cnt - 11 ELSE rn - 5 END AS s0,
         CASE WHEN rn < 5 THEN rn - 5 WHEN rn >= cnt - 5 THEN rn - cnt + 6 ELSE 0 END AS ti
  FROM w
),
sm AS (
  SELECT zone_id, index_name, date, value,
         CASE WHEN cnt < 11 THEN value ELSE
             list_sum(list_transform(range(0, 11), lambda j:
                 (1.0 / 11 + ti * (j - 5) / 110.0
                  + (ti * ti - 10) * ((j - 5) * (j - 5) - 10) / 858.0) * allv[s0 + j + 1]))
         END AS value_smoothed
  FROM g
),
cut AS (
  SELECT zone_id, index_name, CAST(year(date) AS INTEGER) AS year, date, value_smoothed FROM sm
  WHERE month(date) * 100 + day(date) BETWEEN 401 AND 1031 AND year(date) BETWEEN 2019 AND 2024
),
cut20 AS (
  SELECT * FROM cut
  WHERE (zone_id, index_name, year) IN (SELECT zone_id, index_name, year FROM cut GROUP BY 1, 2, 3 HAVING count(*) >= 20)
),
st AS (
  SELECT zone_id, index_name, year, min(value_smoothed) AS mn, max(value_smoothed) AS mx,
         sum(value_smoothed) - (arg_min(value_smoothed, date) + arg_max(value_smoothed, date)) / 2 AS integral_auc
  FROM cut20 GROUP BY zone_id, index_name, year
),
j AS (SELECT a.*, b.mn, b.mx FROM cut20 a JOIN st b ON a.zone_id = b.zone_id AND a.index_name = b.index_name AND a.year = b.year),
pk AS (
  SELECT zone_id, index_name, year, min(date) FILTER (WHERE value_smoothed = mx) AS peak_date,
         min(date) FILTER (WHERE value_smoothed >= mn + 0.2 * (mx - mn)) AS greenup_date
  FROM j GROUP BY zone_id, index_name, year
),
se AS (
  SELECT a.zone_id, a.index_name, a.year, min(a.date) FILTER (WHERE a.date > b.peak_date AND a.value_smoothed <= a.mn + 0.8 * (a.mx - a.mn)) AS senescence_date
  FROM j a JOIN pk b ON a.zone_id = b.zone_id AND a.index_name = b.index_name AND a.year = b.year GROUP BY a.zone_id, a.index_name, a.year
),
rec AS (
  SELECT st.*, pk.greenup_date, pk.peak_date, se.senescence_date
  FROM st JOIN pk USING (zone_id, index_name, year) JOIN se USING (zone_id, index_name, year)
),
ids AS (
  SELECT CAST(z.zone_id AS BIGINT) AS zone_id, CAST(r.id AS BIGINT) AS province_id
  FROM zones z JOIN zone_registry r ON r.name = z.name
)
,
fresh AS (
  SELECT ids.province_id, rec.year, rec.index_name, rec.greenup_date, rec.peak_date, rec.senescence_date,
    CAST(dayofyear(rec.greenup_date) AS INTEGER) AS greenup_doy, CAST(dayofyear(rec.peak_date) AS INTEGER) AS peak_doy,
    CAST(dayofyear(rec.senescence_date) AS INTEGER) AS senescence_doy,
    CAST(rec.senescence_date - rec.greenup_date AS INTEGER) AS season_length_days,
    CAST(round(rec.mx, 4) AS DECIMAL(6,4)) AS peak_value, CAST(round(rec.mn, 4) AS DECIMAL(6,4)) AS min_value,
    CAST(round(rec.mx, 4) AS DECIMAL(6,4)) AS max_value, CAST(round(rec.integral_auc, 2) AS DECIMAL(10,2)) AS integral_auc
  FROM rec JOIN ids USING (zone_id)
  WHERE rec.peak_date IS NOT NULL
)
SELECT CAST(o.province_id AS BIGINT) AS province_id, o.year, o.index_name, o.greenup_date, o.peak_date, o.senescence_date,
  o.greenup_doy, o.peak_doy, o.senescence_doy, o.season_length_days, o.peak_value, o.min_value, o.max_value, o.integral_auc
FROM phenology_store o
WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.province_id = o.province_id AND f.year = o.year AND f.index_name = o.index_name
)
UNION ALL
SELECT * FROM fresh
