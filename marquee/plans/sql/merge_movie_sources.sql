-- The final movie table, one row per imdbId.
SELECT * FROM movies_final
