WITH docs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id) AS rn FROM forecast_payloads WHERE product = 'civil') WHERE rn = 1
),
ok AS (
  SELECT payload_id, location_name, init, json_extract(payload, '$.dataseries') AS series
  FROM docs WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.dataseries') = 'ARRAY' ELSE false END
)
SELECT payload_id, location_name, init, CAST(i - 1 AS INTEGER) AS position,
       TRY_CAST(json_extract(series, '$[' || (i - 1) || '].timepoint') AS INTEGER) AS timepoint,
       json_extract_string(series, '$[' || (i - 1) || '].weather') AS weather,
       json_extract_string(series, '$[' || (i - 1) || '].rh2m') AS rh2m,
       TRY_CAST(json_extract(series, '$[' || (i - 1) || '].temp2m') AS INTEGER) AS temp2m
FROM ok, LATERAL (SELECT unnest(range(1, CAST(json_array_length(series) AS BIGINT) + 1)) AS i) v
