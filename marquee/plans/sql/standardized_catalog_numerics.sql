-- Imputed catalog numerics centered and divided by the sample deviation (0 when constant).
SELECT tconst, CASE WHEN (SELECT stddev_samp(averageRating_imputed) FROM imputed_catalog) > 0 THEN (averageRating_imputed - (SELECT avg(averageRating_imputed) FROM imputed_catalog)) / (SELECT stddev_samp(averageRating_imputed) FROM imputed_catalog) ELSE 0.0 END AS scaled_averageRating, CASE WHEN (SELECT stddev_samp(numVotes_imputed) FROM imputed_catalog) > 0 THEN (numVotes_imputed - (SELECT avg(numVotes_imputed) FROM imputed_catalog)) / (SELECT stddev_samp(numVotes_imputed) FROM imputed_catalog) ELSE 0.0 END AS scaled_numVotes, CASE WHEN (SELECT stddev_samp(startYear_imputed) FROM imputed_catalog) > 0 THEN (startYear_imputed - (SELECT avg(startYear_imputed) FROM imputed_catalog)) / (SELECT stddev_samp(startYear_imputed) FROM imputed_catalog) ELSE 0.0 END AS scaled_startYear, CASE WHEN (SELECT stddev_samp(runtimeMinutes_imputed) FROM imputed_catalog) > 0 THEN (runtimeMinutes_imputed - (SELECT avg(runtimeMinutes_imputed) FROM imputed_catalog)) / (SELECT stddev_samp(runtimeMinutes_imputed) FROM imputed_catalog) ELSE 0.0 END AS scaled_runtimeMinutes
FROM imputed_catalog
