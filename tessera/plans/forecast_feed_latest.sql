SELECT location_name, product, init, payload_id, fetched_at, payload
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_name, product, init ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM forecast_payloads
)
WHERE rn = 1
