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
)
SELECT * FROM enc
