SELECT p.country, CAST(count(*) AS BIGINT) AS publications
FROM (
  SELECT CASE WHEN place_of_publication LIKE '%London%' THEN 'London'
              ELSE replace(place_of_publication, '-', ' ') END AS place_of_publication
  FROM catalogue
) b
JOIN place_countries p ON b.place_of_publication = p.city
WHERE p.country IS NOT NULL
GROUP BY p.country
