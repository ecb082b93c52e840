WITH wanted AS (
  SELECT DISTINCT event_id FROM event_requests WHERE op IN ('PATCH', 'DELETE') AND event_id IS NOT NULL
)
SELECT w.event_id, e.event_id IS NOT NULL AS found, e.calendar_id, e.name, e.date, e."from", e."to"
FROM wanted w LEFT JOIN calendar_events e ON e.event_id = w.event_id
