SELECT identifier, edition_statement,
       CASE WHEN place_of_publication LIKE '%London%' THEN 'London'
            ELSE replace(place_of_publication, '-', ' ') END AS place_of_publication,
       coalesce(TRY_CAST(regexp_extract(date_of_publication, '^([0-9]{4})', 1) AS INTEGER), 0) AS date_of_publication,
       publisher, title, author, contributors, corporate_author, corporate_contributors,
       former_owner, engraver, issuance_type, flickr_url, shelfmarks
FROM catalogue
