-- Exact lower median of each catalog numeric.
SELECT 'numVotes' AS column_name, CAST(quantile_disc(numVotes, 0.5) AS BIGINT) AS median FROM title_catalog
UNION ALL
SELECT 'startYear' AS column_name, CAST(quantile_disc(startYear, 0.5) AS BIGINT) AS median FROM title_catalog
UNION ALL
SELECT 'runtimeMinutes' AS column_name, CAST(quantile_disc(runtimeMinutes, 0.5) AS BIGINT) AS median FROM title_catalog
UNION ALL
SELECT 'averageRating' AS column_name, CAST(quantile_disc(averageRating, 0.5) AS BIGINT) AS median FROM title_catalog
UNION ALL
SELECT 'isAdult' AS column_name, CAST(quantile_disc(isAdult, 0.5) AS BIGINT) AS median FROM title_catalog
