-- Site movie records with rating count and mean, title, genres and tag count.
SELECT * FROM site_ingest
