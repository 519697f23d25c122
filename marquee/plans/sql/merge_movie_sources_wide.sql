-- Every matching combination of the three sources.
SELECT * FROM movies_wide
