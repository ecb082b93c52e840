WITH stored AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS event_date, CASE WHEN regexp_full_match("from", '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part("from", ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part("from", ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part("from", ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part("from", ':', 2) AS INTEGER) END AS from_minute, CASE WHEN regexp_full_match("to", '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part("to", ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part("to", ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part("to", ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part("to", ':', 2) AS INTEGER) END AS to_minute
  FROM calendar_events
),
slots AS (
  SELECT event_id, calendar_id, event_date, from_minute, to_minute FROM stored
  WHERE event_date IS NOT NULL AND from_minute IS NOT NULL AND to_minute IS NOT NULL AND from_minute < to_minute
),
ev AS (
  SELECT event_id, event_date, from_minute, location[1].suburb AS suburb FROM stored
  WHERE from_minute IS NOT NULL AND event_date - DATE '2024-12-20' BETWEEN 0 AND 7
),
latest AS (
  SELECT * FROM (
    SELECT payload_id, location_name, CAST(strptime(substr(init, 1, 8), '%Y%m%d') AS DATE) AS init_date,
           json_extract(payload, '$.dataseries') AS series,
           row_number() OVER (PARTITION BY location_name ORDER BY init DESC, fetched_at DESC, payload_id DESC) AS rn
    FROM forecast_payloads
    WHERE product = 'civil' AND json_valid(payload) AND CAST(try_strptime(substr(init, 1, 8), '%Y%m%d') AS DATE) <= DATE '2024-12-20'
  ) WHERE rn = 1
),
steps AS (
  SELECT l.location_name, l.payload_id, l.init_date,
         TRY_CAST(json_extract(series, '$[' || (i - 1) || '].timepoint') AS INTEGER) AS timepoint,
         json_extract_string(series, '$[' || (i - 1) || '].weather') AS weather,
         json_extract_string(series, '$[' || (i - 1) || '].rh2m') AS rh2m,
         TRY_CAST(json_extract(series, '$[' || (i - 1) || '].temp2m') AS INTEGER) AS temp2m
  FROM latest l, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(series), 0) AS BIGINT) + 1)) AS i) v
),
hit AS (
  SELECT e.event_id, s.weather, s.rh2m, s.temp2m,
         row_number() OVER (PARTITION BY e.event_id ORDER BY s.timepoint, s.weather, s.rh2m, s.temp2m) AS rn
  FROM ev e JOIN latest l ON l.location_name = e.suburb
  JOIN steps s ON s.location_name = e.suburb
   AND s.timepoint > (e.event_date - l.init_date) * 24 + e.from_minute // 60
),
wx AS (
  SELECT e.event_id, h.weather, h.rh2m AS humidity, h.temp2m AS temperature
  FROM ev e LEFT JOIN (SELECT * FROM hit WHERE rn = 1) h ON h.event_id = e.event_id
),
hol AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d, min(local_name) AS holiday
  FROM public_holidays GROUP BY 1
),
o AS (
  SELECT event_id,
         lag(event_id) OVER (PARTITION BY calendar_id ORDER BY event_date, from_minute, event_id) AS previous_event_id,
         lead(event_id) OVER (PARTITION BY calendar_id ORDER BY event_date, from_minute, event_id) AS next_event_id
  FROM stored WHERE event_date IS NOT NULL AND from_minute IS NOT NULL
)
SELECT s.event_id, s.calendar_id, s.name,
       CASE WHEN s.event_date IS NOT NULL THEN isodow(s.event_date) >= 6 END AS weekend,
       hol.holiday, wx.weather, wx.humidity, wx.temperature, o.previous_event_id, o.next_event_id
FROM stored s
LEFT JOIN hol ON hol.d = s.event_date
LEFT JOIN wx ON wx.event_id = s.event_id
LEFT JOIN o ON o.event_id = s.event_id
