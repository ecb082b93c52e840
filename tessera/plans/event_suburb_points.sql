WITH best AS (
  SELECT official_name_suburb, official_code_suburb, geo_point FROM (
    SELECT *, row_number() OVER (PARTITION BY official_name_suburb ORDER BY official_code_suburb) AS rn
    FROM suburbs WHERE official_name_suburb IS NOT NULL) WHERE rn = 1
),
pts AS (
  SELECT official_name_suburb, official_code_suburb,
       CASE WHEN regexp_full_match(trim(split_part(geo_point, ',', 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND regexp_full_match(trim(substr(geo_point, strpos(geo_point, ',') + 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND strpos(geo_point, ',') > 0
            THEN CAST(trim(substr(geo_point, strpos(geo_point, ',') + 1)) AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(trim(split_part(geo_point, ',', 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND regexp_full_match(trim(substr(geo_point, strpos(geo_point, ',') + 1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND strpos(geo_point, ',') > 0
            THEN CAST(trim(split_part(geo_point, ',', 1)) AS DOUBLE) END AS lat
  FROM best
),
ev AS (SELECT event_id, location[1].suburb AS suburb FROM calendar_events)
SELECT ev.event_id, ev.suburb, pts.official_code_suburb, pts.lat, pts.lon
FROM ev LEFT JOIN pts ON pts.official_name_suburb = ev.suburb
