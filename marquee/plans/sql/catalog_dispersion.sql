-- Sample deviation and variance of each catalog numeric.
SELECT 'numVotes' AS column_name, stddev_samp(numVotes) AS stddev, var_samp(numVotes) AS variance FROM title_catalog
UNION ALL
SELECT 'startYear' AS column_name, stddev_samp(startYear) AS stddev, var_samp(startYear) AS variance FROM title_catalog
UNION ALL
SELECT 'runtimeMinutes' AS column_name, stddev_samp(runtimeMinutes) AS stddev, var_samp(runtimeMinutes) AS variance FROM title_catalog
UNION ALL
SELECT 'averageRating' AS column_name, stddev_samp(averageRating) AS stddev, var_samp(averageRating) AS variance FROM title_catalog
UNION ALL
SELECT 'isAdult' AS column_name, stddev_samp(isAdult) AS stddev, var_samp(isAdult) AS variance FROM title_catalog
