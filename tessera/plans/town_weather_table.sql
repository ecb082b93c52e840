WITH top AS (
  SELECT city, population, lat, lng FROM towns WHERE population IS NOT NULL
  ORDER BY population DESC, city, lat LIMIT 10
),
latest AS (
  SELECT * FROM (
    SELECT payload_id, location_name, CAST(strptime(substr(init, 1, 8), '%Y%m%d') AS DATE) AS init_date,
           json_extract(payload, '$.dataseries') AS series,
           row_number() OVER (PARTITION BY location_name ORDER BY init DESC, fetched_at DESC, payload_id DESC) AS rn
    FROM forecast_payloads
    WHERE product = 'civillight' AND json_valid(payload) AND CAST(try_strptime(substr(init, 1, 8), '%Y%m%d') AS DATE) <= DATE '2024-12-20'
  ) WHERE rn = 1
),
entry AS (
  SELECT t.city, t.population, t.lat, t.lng,
         json_extract(l.series, '$[' || (DATE '2024-12-22' - l.init_date) || ']') AS e
  FROM top t LEFT JOIN latest l ON l.location_name = t.city
)
SELECT city, population, lat, lng,
       json_extract_string(e, '$.weather') AS weather,
       TRY_CAST(json_extract(e, '$.temp2m.max') AS INTEGER) AS temp_max,
       TRY_CAST(json_extract(e, '$.temp2m.min') AS INTEGER) AS temp_min,
       CASE WHEN e IS NOT NULL THEN city || chr(10) || json_extract_string(e, '$.weather') || chr(10) ||
            'temp_max: ' || json_extract(e, '$.temp2m.max') || chr(10) || 'temp_min: ' || json_extract(e, '$.temp2m.min') END AS label
FROM entry
