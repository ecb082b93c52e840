WITH stored AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS event_date, CASE WHEN regexp_full_match("from", '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part("from", ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part("from", ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part("from", ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part("from", ':', 2) AS INTEGER) END AS from_minute, CASE WHEN regexp_full_match("to", '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part("to", ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part("to", ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part("to", ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part("to", ':', 2) AS INTEGER) END AS to_minute
  FROM calendar_events
),
slots AS (
  SELECT event_id, calendar_id, event_date, from_minute, to_minute FROM stored
  WHERE event_date IS NOT NULL AND from_minute IS NOT NULL AND to_minute IS NOT NULL AND from_minute < to_minute
),
days AS (SELECT DISTINCT calendar_id, event_date FROM slots),
free AS (
  SELECT calendar_id, event_date, minute, minute - row_number() OVER (PARTITION BY calendar_id, event_date ORDER BY minute) AS stretch
  FROM days CROSS JOIN (SELECT CAST(range AS INTEGER) AS minute FROM range(1440))
  WHERE NOT EXISTS (
    SELECT 1 FROM slots s
    WHERE s.calendar_id = days.calendar_id AND s.event_date = days.event_date AND minute >= s.from_minute AND minute < s.to_minute
  )
)
SELECT calendar_id, event_date, min(minute) AS free_from, max(minute) + 1 AS free_to
FROM free GROUP BY calendar_id, event_date, stretch
