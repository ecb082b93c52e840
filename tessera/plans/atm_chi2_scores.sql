WITH d_atm_zone AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS n FROM (SELECT DISTINCT atm_zone AS v FROM atm_sites WHERE split = 'train' AND atm_zone IS NOT NULL)),
d_school_around AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS n FROM (SELECT DISTINCT school_around AS v FROM atm_sites WHERE split = 'train' AND school_around IS NOT NULL)),
d_atm_placement AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS n FROM (SELECT DISTINCT atm_placement AS v FROM atm_sites WHERE split = 'train' AND atm_placement IS NOT NULL)),
d_atm_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS n FROM (SELECT DISTINCT atm_type AS v FROM atm_sites WHERE split = 'train' AND atm_type IS NOT NULL)),
d_atm_location_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS n FROM (SELECT DISTINCT atm_location_type AS v FROM atm_sites WHERE split = 'train' AND atm_location_type IS NOT NULL)),
d_atm_looks AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS n FROM (SELECT DISTINCT atm_looks AS v FROM atm_sites WHERE split = 'train' AND atm_looks IS NOT NULL)),
d_atm_attached_to AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS n FROM (SELECT DISTINCT atm_attached_to AS v FROM atm_sites WHERE split = 'train' AND atm_attached_to IS NOT NULL)),
d_day_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS n FROM (SELECT DISTINCT day_type AS v FROM atm_sites WHERE split = 'train' AND day_type IS NOT NULL)),
enc AS (
  SELECT s.site_id, s.split, s.number_of_shops_around_atm, CAST(CASE WHEN s.atm_zone IS NULL THEN 0 ELSE coalesce((SELECT code FROM d_atm_zone WHERE v = s.atm_zone), (SELECT count(*) FROM d_atm_zone)) END AS INTEGER) AS atm_zone, s.no_of_other_atms_in_1_km_radius, s.estimated_number_of_houses_in_1_km_radius, CAST(CASE WHEN s.school_around IS NULL THEN 0 ELSE coalesce((SELECT code FROM d_school_around WHERE v = s.school_around), (SELECT count(*) FROM d_school_around)) END AS INTEGER) AS school_around, s.average_wait_time, CAST(CASE WHEN s.atm_placement IS NULL THEN 0 ELSE coalesce((SELECT code FROM d_atm_placement WHERE v = s.atm_placement), (SELECT count(*) FROM d_atm_placement)) END AS INTEGER) AS atm_placement, CAST(CASE WHEN s.atm_type IS NULL THEN 0 ELSE coalesce((SELECT code FROM d_atm_type WHERE v = s.atm_type), (SELECT count(*) FROM d_atm_type)) END AS INTEGER) AS atm_type, CAST(CASE WHEN s.atm_location_type IS NULL THEN 0 ELSE coalesce((SELECT code FROM d_atm_location_type WHERE v = s.atm_location_type), (SELECT count(*) FROM d_atm_location_type)) END AS INTEGER) AS atm_location_type, CAST(CASE WHEN s.atm_looks IS NULL THEN 0 ELSE coalesce((SELECT code FROM d_atm_looks WHERE v = s.atm_looks), (SELECT count(*) FROM d_atm_looks)) END AS INTEGER) AS atm_looks, CAST(CASE WHEN s.atm_attached_to IS NULL THEN 0 ELSE coalesce((SELECT code FROM d_atm_attached_to WHERE v = s.atm_attached_to), (SELECT count(*) FROM d_atm_attached_to)) END AS INTEGER) AS atm_attached_to, CAST(CASE WHEN s.day_type IS NULL THEN 0 ELSE coalesce((SELECT code FROM d_day_type WHERE v = s.day_type), (SELECT count(*) FROM d_day_type)) END AS INTEGER) AS day_type, s.revenue, s.rating
  FROM atm_sites s
),
dom AS (
  SELECT 'number_of_shops_around_atm' AS column_name, 0 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY number_of_shops_around_atm) UNION ALL
  SELECT 'atm_zone' AS column_name, 1 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY atm_zone) UNION ALL
  SELECT 'no_of_other_atms_in_1_km_radius' AS column_name, 2 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY no_of_other_atms_in_1_km_radius) UNION ALL
  SELECT 'estimated_number_of_houses_in_1_km_radius' AS column_name, 3 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY estimated_number_of_houses_in_1_km_radius) UNION ALL
  SELECT 'school_around' AS column_name, 4 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY school_around) UNION ALL
  SELECT 'average_wait_time' AS column_name, 5 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY average_wait_time) UNION ALL
  SELECT 'atm_placement' AS column_name, 6 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY atm_placement) UNION ALL
  SELECT 'atm_type' AS column_name, 7 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY atm_type) UNION ALL
  SELECT 'atm_location_type' AS column_name, 8 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY atm_location_type) UNION ALL
  SELECT 'atm_looks' AS column_name, 9 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY atm_looks) UNION ALL
  SELECT 'atm_attached_to' AS column_name, 10 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY atm_attached_to) UNION ALL
  SELECT 'day_type' AS column_name, 11 AS pos, max(c) / sum(c) AS dominant_share FROM (SELECT count(*) AS c FROM enc WHERE split = 'train' GROUP BY day_type)
),
long AS (
  SELECT site_id, split, rating, 'number_of_shops_around_atm' AS feature, CAST(number_of_shops_around_atm AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'atm_zone' AS feature, CAST(atm_zone AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'no_of_other_atms_in_1_km_radius' AS feature, CAST(no_of_other_atms_in_1_km_radius AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'estimated_number_of_houses_in_1_km_radius' AS feature, CAST(estimated_number_of_houses_in_1_km_radius AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'school_around' AS feature, CAST(school_around AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'average_wait_time' AS feature, CAST(average_wait_time AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'atm_placement' AS feature, CAST(atm_placement AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'atm_type' AS feature, CAST(atm_type AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'atm_location_type' AS feature, CAST(atm_location_type AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'atm_looks' AS feature, CAST(atm_looks AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'atm_attached_to' AS feature, CAST(atm_attached_to AS DOUBLE) AS value FROM enc UNION ALL
  SELECT site_id, split, rating, 'day_type' AS feature, CAST(day_type AS DOUBLE) AS value FROM enc
),
kept AS (SELECT column_name AS feature, pos FROM dom WHERE dominant_share <= 0.9),
per AS (
  SELECT l.feature, l.rating, count(*) AS n_c, sum(l.value) AS o
  FROM long l JOIN kept k ON k.feature = l.feature WHERE l.split = 'train' GROUP BY l.feature, l.rating
),
e AS (
  SELECT feature, rating, o, n_c * 1.0 / sum(n_c) OVER (PARTITION BY feature) * sum(o) OVER (PARTITION BY feature) AS ex,
         sum(o) OVER (PARTITION BY feature) AS total
  FROM per
),
sc AS (
  SELECT e.feature, k.pos, CASE WHEN max(total) <> 0 THEN sum(CASE WHEN ex <> 0 THEN (o - ex) * (o - ex) / ex END) END AS score
  FROM e JOIN kept k ON k.feature = e.feature GROUP BY e.feature, k.pos
),
ranked AS (
  SELECT feature, score, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, pos DESC) AS INTEGER) AS rank FROM sc
)
SELECT feature, score, rank, rank <= least(8, (SELECT count(*) FROM ranked)) AS selected FROM ranked
