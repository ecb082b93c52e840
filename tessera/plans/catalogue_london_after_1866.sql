SELECT identifier, place_of_publication, date_of_publication, publisher, title, author
FROM (
  SELECT identifier, publisher, title, author,
         CASE WHEN place_of_publication LIKE '%London%' THEN 'London'
              ELSE replace(place_of_publication, '-', ' ') END AS place_of_publication,
         coalesce(TRY_CAST(regexp_extract(date_of_publication, '^([0-9]{4})', 1) AS INTEGER), 0) AS date_of_publication
  FROM catalogue
)
WHERE place_of_publication = 'London' AND date_of_publication > 1866
