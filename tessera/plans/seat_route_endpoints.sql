SELECT year, month, in_out, airline, route, australian_city, international_city,
       CASE WHEN in_out = 'O' THEN australian_city ELSE international_city END AS source_city,
       CASE WHEN in_out = 'O' THEN international_city ELSE australian_city END AS destination_city
FROM seat_rows
