-- Position, name, type and non-null count of each catalog column.
SELECT 1 AS position, 'nconst' AS column_name, 'string' AS data_type, count(nconst) AS n_non_null FROM title_catalog
UNION ALL
SELECT 2 AS position, 'tconst' AS column_name, 'string' AS data_type, count(tconst) AS n_non_null FROM title_catalog
UNION ALL
SELECT 3 AS position, 'titleType' AS column_name, 'string' AS data_type, count(titleType) AS n_non_null FROM title_catalog
UNION ALL
SELECT 4 AS position, 'primaryTitle' AS column_name, 'string' AS data_type, count(primaryTitle) AS n_non_null FROM title_catalog
UNION ALL
SELECT 5 AS position, 'originalTitle' AS column_name, 'string' AS data_type, count(originalTitle) AS n_non_null FROM title_catalog
UNION ALL
SELECT 6 AS position, 'genres' AS column_name, 'string' AS data_type, count(genres) AS n_non_null FROM title_catalog
UNION ALL
SELECT 7 AS position, 'numVotes' AS column_name, 'int' AS data_type, count(numVotes) AS n_non_null FROM title_catalog
UNION ALL
SELECT 8 AS position, 'directors' AS column_name, 'string' AS data_type, count(directors) AS n_non_null FROM title_catalog
UNION ALL
SELECT 9 AS position, 'writers' AS column_name, 'string' AS data_type, count(writers) AS n_non_null FROM title_catalog
UNION ALL
SELECT 10 AS position, 'category' AS column_name, 'string' AS data_type, count(category) AS n_non_null FROM title_catalog
UNION ALL
SELECT 11 AS position, 'primaryName' AS column_name, 'string' AS data_type, count(primaryName) AS n_non_null FROM title_catalog
UNION ALL
SELECT 12 AS position, 'startYear' AS column_name, 'int' AS data_type, count(startYear) AS n_non_null FROM title_catalog
UNION ALL
SELECT 13 AS position, 'runtimeMinutes' AS column_name, 'int' AS data_type, count(runtimeMinutes) AS n_non_null FROM title_catalog
UNION ALL
SELECT 14 AS position, 'averageRating' AS column_name, 'int' AS data_type, count(averageRating) AS n_non_null FROM title_catalog
UNION ALL
SELECT 15 AS position, 'isAdult' AS column_name, 'int' AS data_type, count(isAdult) AS n_non_null FROM title_catalog
