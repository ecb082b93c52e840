SELECT b.identifier, b.place_of_publication, p.city, p.country
FROM (
  SELECT identifier,
         CASE WHEN place_of_publication LIKE '%London%' THEN 'London'
              ELSE replace(place_of_publication, '-', ' ') END AS place_of_publication
  FROM catalogue
) b
LEFT JOIN place_countries p ON b.place_of_publication = p.city
