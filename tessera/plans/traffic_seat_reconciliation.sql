WITH traffic AS (
  SELECT DISTINCT year, month, australian_port, foreign_port, country FROM city_pairs
),
seats AS (
  SELECT s.year, s.month, s.australian_city AS australian_port, s.international_city AS foreign_port,
         coalesce(s.max_seats, 0) AS max_seats, t.country IS NOT NULL AS joins
  FROM seat_rows s LEFT JOIN traffic t
    ON s.year = t.year AND s.month = t.month AND s.australian_city = t.australian_port
   AND s.international_city = t.foreign_port AND s.port_country = t.country
),
listed AS (
  SELECT year, month, australian_port, foreign_port, count(*) AS listed, count(*) FILTER (joins) AS joined,
         coalesce(sum(max_seats) FILTER (NOT joins), 0) AS lost_seats
  FROM seats GROUP BY ALL
),
routes AS (SELECT DISTINCT year, month, australian_port, foreign_port, true AS in_traffic FROM traffic)
SELECT year, month, australian_port, foreign_port, coalesce(in_traffic, false) AS in_traffic,
       coalesce(listed, 0) AS listed, coalesce(joined, 0) AS joined, CAST(coalesce(lost_seats, 0) AS BIGINT) AS lost_seats
FROM routes FULL JOIN listed USING (year, month, australian_port, foreign_port)
