WITH posts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM event_requests WHERE op = 'POST') WHERE rn = 1
),
parsed AS (
  SELECT seq, calendar_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.date'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(json_extract_string(body, '$.date'), '%d-%m-%Y') AS DATE) END AS d,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.from'), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(json_extract_string(body, '$.from'), ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part(json_extract_string(body, '$.from'), ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part(json_extract_string(body, '$.from'), ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(json_extract_string(body, '$.from'), ':', 2) AS INTEGER) END AS f,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.to'), '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(json_extract_string(body, '$.to'), ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part(json_extract_string(body, '$.to'), ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part(json_extract_string(body, '$.to'), ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(json_extract_string(body, '$.to'), ':', 2) AS INTEGER) END AS t
  FROM posts
),
checked AS (
  SELECT seq, calendar_id,
         CASE WHEN keys IS NULL THEN 'bad_body' WHEN d IS NULL THEN 'bad_date'
              WHEN f IS NULL OR t IS NULL THEN 'bad_time' WHEN f >= t THEN 'bad_range'
              WHEN len(list_filter(keys, lambda k: k NOT IN ('name', 'date', 'from', 'to', 'location', 'description'))) > 0 THEN 'bad_key'
              ELSE 'valid' END AS status, d, f, t
  FROM parsed
)
SELECT seq, calendar_id, status,
       CASE WHEN status = 'valid' THEN d END AS event_date,
       CASE WHEN status = 'valid' THEN f END AS from_minute,
       CASE WHEN status = 'valid' THEN t END AS to_minute
FROM checked
