WITH oriented AS (
  SELECT airline, route, year,
         CASE WHEN in_out = 'O' THEN australian_city ELSE international_city END AS source_city,
         CASE WHEN in_out = 'O' THEN international_city ELSE australian_city END AS destination_city
  FROM seat_rows
),
trends AS (
  SELECT airline, source_city, destination_city,
         -- Twice the distance of each year from the middle of 2003 to 2024: the sign of the slope.
         coalesce(sum(2 * year - 4027) FILTER (WHERE route IS NOT NULL AND year BETWEEN 2003 AND 2024), 0) AS slope
  FROM oriented
  WHERE airline IS NOT NULL AND source_city IS NOT NULL AND destination_city IS NOT NULL
  GROUP BY airline, source_city, destination_city
)
SELECT source_city, destination_city, count(*) AS airlines, count(*) FILTER (WHERE slope < 0) AS declining
FROM trends GROUP BY source_city, destination_city
