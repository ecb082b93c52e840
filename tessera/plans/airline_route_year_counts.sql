SELECT airline, source_city, destination_city,
       CAST(count(route) FILTER (WHERE year = 2003) AS BIGINT) AS "2003",
       CAST(count(route) FILTER (WHERE year = 2004) AS BIGINT) AS "2004",
       CAST(count(route) FILTER (WHERE year = 2005) AS BIGINT) AS "2005",
       CAST(count(route) FILTER (WHERE year = 2006) AS BIGINT) AS "2006",
       CAST(count(route) FILTER (WHERE year = 2007) AS BIGINT) AS "2007",
       CAST(count(route) FILTER (WHERE year = 2008) AS BIGINT) AS "2008",
       CAST(count(route) FILTER (WHERE year = 2009) AS BIGINT) AS "2009",
       CAST(count(route) FILTER (WHERE year = 2010) AS BIGINT) AS "2010",
       CAST(count(route) FILTER (WHERE year = 2011) AS BIGINT) AS "2011",
       CAST(count(route) FILTER (WHERE year = 2012) AS BIGINT) AS "2012",
       CAST(count(route) FILTER (WHERE year = 2013) AS BIGINT) AS "2013",
       CAST(count(route) FILTER (WHERE year = 2014) AS BIGINT) AS "2014",
       CAST(count(route) FILTER (WHERE year = 2015) AS BIGINT) AS "2015",
       CAST(count(route) FILTER (WHERE year = 2016) AS BIGINT) AS "2016",
       CAST(count(route) FILTER (WHERE year = 2017) AS BIGINT) AS "2017",
       CAST(count(route) FILTER (WHERE year = 2018) AS BIGINT) AS "2018",
       CAST(count(route) FILTER (WHERE year = 2019) AS BIGINT) AS "2019",
       CAST(count(route) FILTER (WHERE year = 2020) AS BIGINT) AS "2020",
       CAST(count(route) FILTER (WHERE year = 2021) AS BIGINT) AS "2021",
       CAST(count(route) FILTER (WHERE year = 2022) AS BIGINT) AS "2022",
       CAST(count(route) FILTER (WHERE year = 2023) AS BIGINT) AS "2023",
       CAST(count(route) FILTER (WHERE year = 2024) AS BIGINT) AS "2024"
FROM (
  SELECT airline, route, year,
         CASE WHEN in_out = 'O' THEN australian_city ELSE international_city END AS source_city,
         CASE WHEN in_out = 'O' THEN international_city ELSE australian_city END AS destination_city
  FROM seat_rows
)
WHERE airline IS NOT NULL AND source_city IS NOT NULL AND destination_city IS NOT NULL
GROUP BY airline, source_city, destination_city
