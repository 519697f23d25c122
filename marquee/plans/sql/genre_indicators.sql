-- (title, genre) pairs from the catalog's comma-separated genres, each pair once.
SELECT DISTINCT tconst, unnest(regexp_split_to_array(genres, ',\s*')) AS genre FROM title_catalog WHERE genres IS NOT NULL
