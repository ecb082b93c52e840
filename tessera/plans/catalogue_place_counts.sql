SELECT place_of_publication, CAST(count(*) AS BIGINT) AS records
FROM (
  SELECT CASE WHEN place_of_publication LIKE '%London%' THEN 'London'
              ELSE replace(place_of_publication, '-', ' ') END AS place_of_publication
  FROM catalogue
)
WHERE place_of_publication IS NOT NULL
GROUP BY place_of_publication
