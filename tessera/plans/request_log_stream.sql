SELECT seq, received_at, calendar_id, op, event_id, body
FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM event_requests)
WHERE rn = 1
