-- Count, mean, deviation, extremes and interpolated quartiles of each catalog numeric.
SELECT 'numVotes' AS column_name, count(numVotes) AS count, avg(numVotes) AS mean, stddev_samp(numVotes) AS std, CAST(min(numVotes) AS DOUBLE) AS min,
       quantile_cont(numVotes, 0.25) AS q25, quantile_cont(numVotes, 0.5) AS q50, quantile_cont(numVotes, 0.75) AS q75, CAST(max(numVotes) AS DOUBLE) AS max
FROM title_catalog
UNION ALL
SELECT 'startYear' AS column_name, count(startYear) AS count, avg(startYear) AS mean, stddev_samp(startYear) AS std, CAST(min(startYear) AS DOUBLE) AS min,
       quantile_cont(startYear, 0.25) AS q25, quantile_cont(startYear, 0.5) AS q50, quantile_cont(startYear, 0.75) AS q75, CAST(max(startYear) AS DOUBLE) AS max
FROM title_catalog
UNION ALL
SELECT 'runtimeMinutes' AS column_name, count(runtimeMinutes) AS count, avg(runtimeMinutes) AS mean, stddev_samp(runtimeMinutes) AS std, CAST(min(runtimeMinutes) AS DOUBLE) AS min,
       quantile_cont(runtimeMinutes, 0.25) AS q25, quantile_cont(runtimeMinutes, 0.5) AS q50, quantile_cont(runtimeMinutes, 0.75) AS q75, CAST(max(runtimeMinutes) AS DOUBLE) AS max
FROM title_catalog
UNION ALL
SELECT 'averageRating' AS column_name, count(averageRating) AS count, avg(averageRating) AS mean, stddev_samp(averageRating) AS std, CAST(min(averageRating) AS DOUBLE) AS min,
       quantile_cont(averageRating, 0.25) AS q25, quantile_cont(averageRating, 0.5) AS q50, quantile_cont(averageRating, 0.75) AS q75, CAST(max(averageRating) AS DOUBLE) AS max
FROM title_catalog
UNION ALL
SELECT 'isAdult' AS column_name, count(isAdult) AS count, avg(isAdult) AS mean, stddev_samp(isAdult) AS std, CAST(min(isAdult) AS DOUBLE) AS min,
       quantile_cont(isAdult, 0.25) AS q25, quantile_cont(isAdult, 0.5) AS q50, quantile_cont(isAdult, 0.75) AS q75, CAST(max(isAdult) AS DOUBLE) AS max
FROM title_catalog
