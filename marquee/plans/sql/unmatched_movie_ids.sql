-- Site movies whose imdbId is NULL or matches no catalog title.
SELECT movieId, imdbId, CASE WHEN imdbId IS NULL THEN 'null_id' ELSE 'no_title' END AS reason
FROM site_catalog s
WHERE imdbId IS NULL OR NOT EXISTS (SELECT 1 FROM title_catalog c WHERE c.tconst = s.imdbId)
