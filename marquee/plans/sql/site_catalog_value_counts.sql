-- Value counts of the ingested site catalog's categorical columns, NULL as its own value.
SELECT 'mediaType' AS column_name, mediaType AS value, count(*) AS n FROM site_ingest GROUP BY mediaType
UNION ALL SELECT 'contentRating', contentRating, count(*) FROM site_ingest GROUP BY contentRating
UNION ALL SELECT 'releaseDate', releaseDate, count(*) FROM site_ingest GROUP BY releaseDate
UNION ALL SELECT 'genres', genres, count(*) FROM site_ingest GROUP BY genres
