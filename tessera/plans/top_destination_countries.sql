WITH c AS (
  SELECT country, CAST(count(*) AS BIGINT) AS unique_foreignport_count
  FROM (SELECT DISTINCT country, australian_port, month FROM city_pairs
        WHERE passengers_out > 0 AND country IS NOT NULL)
  GROUP BY country
)
SELECT country, unique_foreignport_count,
       CAST(row_number() OVER (ORDER BY unique_foreignport_count DESC, country) AS INTEGER) AS position
FROM c
ORDER BY unique_foreignport_count DESC, country
LIMIT 5
