WITH j AS (
  SELECT p.year, p.month, p.australian_port, p.foreign_port, s.port_region, p.passengers_in, p.passengers_out,
         s.in_out, s.max_seats
  FROM city_pairs p
  JOIN (SELECT DISTINCT * FROM seat_rows) s ON p.year = s.year AND p.month = s.month AND p.australian_port = s.australian_city
                  AND p.foreign_port = s.international_city AND p.country = s.port_country
  WHERE s.port_region IS NOT NULL AND s.in_out IS NOT NULL AND p.passengers_in IS NOT NULL
    AND p.passengers_out IS NOT NULL
),
g AS (
  SELECT year, month, australian_port, foreign_port, port_region, passengers_in, passengers_out, in_out,
         avg(max_seats) AS mean_seats
  FROM j GROUP BY ALL
),
u AS (
  SELECT *, CASE WHEN mean_seats <> 0 THEN
           (CASE WHEN in_out = 'O' THEN passengers_out ELSE passengers_in END) / mean_seats END AS seat_utilisation
  FROM g
),
m AS (
  SELECT year, month, port_region, in_out, avg(seat_utilisation) AS seat_utilisation
  FROM u GROUP BY year, month, port_region, in_out
)
SELECT year, port_region, in_out, avg(seat_utilisation) AS seat_utilisation
FROM m GROUP BY year, port_region, in_out
