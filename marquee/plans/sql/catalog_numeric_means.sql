-- Non-null count and mean of each catalog numeric.
SELECT 'numVotes' AS column_name, count(numVotes) AS n_values, avg(numVotes) AS mean FROM title_catalog
UNION ALL
SELECT 'startYear' AS column_name, count(startYear) AS n_values, avg(startYear) AS mean FROM title_catalog
UNION ALL
SELECT 'runtimeMinutes' AS column_name, count(runtimeMinutes) AS n_values, avg(runtimeMinutes) AS mean FROM title_catalog
UNION ALL
SELECT 'averageRating' AS column_name, count(averageRating) AS n_values, avg(averageRating) AS mean FROM title_catalog
UNION ALL
SELECT 'isAdult' AS column_name, count(isAdult) AS n_values, avg(isAdult) AS mean FROM title_catalog
