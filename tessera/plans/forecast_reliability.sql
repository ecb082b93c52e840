WITH docs AS (
  SELECT DISTINCT payload_id, location_name, init, fetched_at, json_extract(payload, '$.dataseries') AS series,
         CAST(try_strptime(left(init, 8), '%Y%m%d') AS DATE) AS issued
  FROM forecast_payloads
  WHERE product = 'civillight' AND CASE WHEN json_valid(payload) THEN json_type(payload, '$.dataseries') = 'ARRAY' ELSE false END
),
chosen AS (
  SELECT * FROM docs WHERE issued IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_name, issued ORDER BY init DESC, fetched_at DESC, payload_id DESC) = 1
),
entries AS (
  SELECT location_name, issued, i, json_extract(series, '$[' || i || ']') AS entry
  FROM chosen, LATERAL (SELECT unnest(range(0, CAST(json_array_length(series) AS BIGINT))) AS i) v
),
days AS (
  SELECT location_name, issued, CAST(try_strptime(json_extract_string(entry, '$.date'), '%Y%m%d') AS DATE) AS forecast_date,
         json_extract_string(entry, '$.weather') AS weather,
         TRY_CAST(json_extract(entry, '$.temp2m.max') AS INTEGER) AS temp_max,
         TRY_CAST(json_extract(entry, '$.temp2m.min') AS INTEGER) AS temp_min
  FROM entries
  QUALIFY forecast_date IS NOT NULL AND row_number() OVER (PARTITION BY location_name, issued, forecast_date ORDER BY i) = 1
)
SELECT CAST(f.forecast_date - f.issued AS INTEGER) AS days_ahead, count(*) AS pairs,
       avg(abs(f.temp_max - t.temp_max)) AS temp_max_error, avg(abs(f.temp_min - t.temp_min)) AS temp_min_error,
       avg(CASE WHEN f.weather = t.weather THEN 1.0 ELSE 0.0 END) AS weather_agreement
FROM days f JOIN days t ON f.location_name = t.location_name AND f.forecast_date = t.forecast_date AND t.issued = t.forecast_date
WHERE f.issued < f.forecast_date
GROUP BY ALL
