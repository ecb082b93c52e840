WITH stored AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS event_date, CASE WHEN regexp_full_match("from", '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part("from", ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part("from", ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part("from", ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part("from", ':', 2) AS INTEGER) END AS from_minute, CASE WHEN regexp_full_match("to", '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part("to", ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part("to", ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part("to", ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part("to", ':', 2) AS INTEGER) END AS to_minute
  FROM calendar_events
),
slots AS (
  SELECT event_id, calendar_id, event_date, from_minute, to_minute FROM stored
  WHERE event_date IS NOT NULL AND from_minute IS NOT NULL AND to_minute IS NOT NULL AND from_minute < to_minute
)
SELECT a.event_id AS first_event_id, b.event_id AS second_event_id, a.calendar_id, a.event_date
FROM slots a JOIN slots b
  ON a.calendar_id = b.calendar_id AND a.event_date = b.event_date AND a.event_id < b.event_id
 AND a.from_minute < b.to_minute AND a.to_minute > b.from_minute
