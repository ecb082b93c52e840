WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM event_requests WHERE op = 'DELETE') WHERE rn = 1
),
f AS (
  SELECT d.seq, d.event_id, e.event_id IS NOT NULL AS stored,
         row_number() OVER (PARTITION BY d.event_id ORDER BY d.seq) AS k
  FROM d LEFT JOIN calendar_events e ON e.event_id = d.event_id
)
SELECT seq, event_id, CASE WHEN stored AND k = 1 THEN 'deleted' ELSE 'not_found' END AS status
FROM f
