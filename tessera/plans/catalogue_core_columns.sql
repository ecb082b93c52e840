SELECT identifier, place_of_publication, date_of_publication, publisher, title, author, flickr_url
FROM catalogue
