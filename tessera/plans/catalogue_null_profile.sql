SELECT column_name, 100.0 * nulls / rows AS null_percent
FROM (
  SELECT count(*) AS rows,
         count(*) - count(identifier) AS identifier, count(*) - count(edition_statement) AS edition_statement,
         count(*) - count(place_of_publication) AS place_of_publication,
         count(*) - count(date_of_publication) AS date_of_publication, count(*) - count(publisher) AS publisher,
         count(*) - count(title) AS title, count(*) - count(author) AS author,
         count(*) - count(contributors) AS contributors, count(*) - count(corporate_author) AS corporate_author,
         count(*) - count(corporate_contributors) AS corporate_contributors,
         count(*) - count(former_owner) AS former_owner, count(*) - count(engraver) AS engraver,
         count(*) - count(issuance_type) AS issuance_type, count(*) - count(flickr_url) AS flickr_url,
         count(*) - count(shelfmarks) AS shelfmarks
  FROM catalogue
) UNPIVOT (nulls FOR column_name IN (identifier, edition_statement, place_of_publication, date_of_publication,
           publisher, title, author, contributors, corporate_author, corporate_contributors, former_owner,
           engraver, issuance_type, flickr_url, shelfmarks))
