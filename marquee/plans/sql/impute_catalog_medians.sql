-- Catalog numerics with NULL set to the column's lower median.
SELECT tconst, coalesce(CAST(averageRating AS DOUBLE), (SELECT CAST(quantile_disc(averageRating, 0.5) AS DOUBLE) FROM title_catalog)) AS averageRating_imputed, coalesce(CAST(numVotes AS DOUBLE), (SELECT CAST(quantile_disc(numVotes, 0.5) AS DOUBLE) FROM title_catalog)) AS numVotes_imputed, coalesce(CAST(startYear AS DOUBLE), (SELECT CAST(quantile_disc(startYear, 0.5) AS DOUBLE) FROM title_catalog)) AS startYear_imputed, coalesce(CAST(runtimeMinutes AS DOUBLE), (SELECT CAST(quantile_disc(runtimeMinutes, 0.5) AS DOUBLE) FROM title_catalog)) AS runtimeMinutes_imputed
FROM title_catalog
