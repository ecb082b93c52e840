WITH stored AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS event_date, CASE WHEN regexp_full_match("from", '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part("from", ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part("from", ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part("from", ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part("from", ':', 2) AS INTEGER) END AS from_minute, CASE WHEN regexp_full_match("to", '[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part("to", ':', 1) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(split_part("to", ':', 2) AS INTEGER) BETWEEN 0 AND 59 THEN TRY_CAST(split_part("to", ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part("to", ':', 2) AS INTEGER) END AS to_minute
  FROM calendar_events
),
slots AS (
  SELECT event_id, calendar_id, event_date, from_minute, to_minute FROM stored
  WHERE event_date IS NOT NULL AND from_minute IS NOT NULL AND to_minute IS NOT NULL AND from_minute < to_minute
),
placed AS (
  SELECT event_id, name, row_number() OVER (ORDER BY event_date DESC NULLS LAST, from_minute ASC NULLS LAST, event_id) - 1 AS place
  FROM stored
),
pages AS (
  SELECT place // 10 + 1 AS page, list({'id': event_id, 'name': name} ORDER BY place) AS events, (SELECT max(place) // 10 + 1 FROM placed) AS last
  FROM placed GROUP BY place // 10
)
SELECT page, 10 AS page_size, events,
       {'self': {'href': '/events?order=-date,+from&page=' || page || '&size=10&filter=id,name'},
        'next': {'href': CASE WHEN page < last THEN '/events?order=-date,+from&page=' || (page + 1) || '&size=10&filter=id,name' END}} AS _links
FROM pages
