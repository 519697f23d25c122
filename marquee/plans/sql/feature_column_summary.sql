-- Max, min, mean, sample variance and non-zero count of each encoded feature.
SELECT 'studio' AS column_name, max(studio) AS max, min(studio) AS min, avg(studio) AS mean, var_samp(studio) AS variance, count(*) FILTER (WHERE studio <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'directors' AS column_name, max(directors) AS max, min(directors) AS min, avg(directors) AS mean, var_samp(directors) AS variance, count(*) FILTER (WHERE directors <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'contentRate' AS column_name, max(contentRate) AS max, min(contentRate) AS min, avg(contentRate) AS mean, var_samp(contentRate) AS variance, count(*) FILTER (WHERE contentRate <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS column_name, max(rnTimeMin) AS max, min(rnTimeMin) AS min, avg(rnTimeMin) AS mean, var_samp(rnTimeMin) AS variance, count(*) FILTER (WHERE rnTimeMin <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'genres' AS column_name, max(genres) AS max, min(genres) AS min, avg(genres) AS mean, var_samp(genres) AS variance, count(*) FILTER (WHERE genres <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'rlYr' AS column_name, max(rlYr) AS max, min(rlYr) AS min, avg(rlYr) AS mean, var_samp(rlYr) AS variance, count(*) FILTER (WHERE rlYr <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'rlMnth' AS column_name, max(rlMnth) AS max, min(rlMnth) AS min, avg(rlMnth) AS mean, var_samp(rlMnth) AS variance, count(*) FILTER (WHERE rlMnth <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'type' AS column_name, max(type) AS max, min(type) AS min, avg(type) AS mean, var_samp(type) AS variance, count(*) FILTER (WHERE type <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'primaryName' AS column_name, max(primaryName) AS max, min(primaryName) AS min, avg(primaryName) AS mean, var_samp(primaryName) AS variance, count(*) FILTER (WHERE primaryName <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'category' AS column_name, max(category) AS max, min(category) AS min, avg(category) AS mean, var_samp(category) AS variance, count(*) FILTER (WHERE category <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'numVotes' AS column_name, max(numVotes) AS max, min(numVotes) AS min, avg(numVotes) AS mean, var_samp(numVotes) AS variance, count(*) FILTER (WHERE numVotes <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'imdbRtCnt' AS column_name, max(imdbRtCnt) AS max, min(imdbRtCnt) AS min, avg(imdbRtCnt) AS mean, var_samp(imdbRtCnt) AS variance, count(*) FILTER (WHERE imdbRtCnt <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'imdbRtBest' AS column_name, max(imdbRtBest) AS max, min(imdbRtBest) AS min, avg(imdbRtBest) AS mean, var_samp(imdbRtBest) AS variance, count(*) FILTER (WHERE imdbRtBest <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'imdbRtWorst' AS column_name, max(imdbRtWorst) AS max, min(imdbRtWorst) AS min, avg(imdbRtWorst) AS mean, var_samp(imdbRtWorst) AS variance, count(*) FILTER (WHERE imdbRtWorst <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'imdbRtAvg' AS column_name, max(imdbRtAvg) AS max, min(imdbRtAvg) AS min, avg(imdbRtAvg) AS mean, var_samp(imdbRtAvg) AS variance, count(*) FILTER (WHERE imdbRtAvg <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'slRateCnt' AS column_name, max(slRateCnt) AS max, min(slRateCnt) AS min, avg(slRateCnt) AS mean, var_samp(slRateCnt) AS variance, count(*) FILTER (WHERE slRateCnt <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'slRateAvg' AS column_name, max(slRateAvg) AS max, min(slRateAvg) AS min, avg(slRateAvg) AS mean, var_samp(slRateAvg) AS variance, count(*) FILTER (WHERE slRateAvg <> 0) AS n_nonzero FROM feature_table
UNION ALL
SELECT 'gross' AS column_name, max(gross) AS max, min(gross) AS min, avg(gross) AS mean, var_samp(gross) AS variance, count(*) FILTER (WHERE gross <> 0) AS n_nonzero FROM feature_table
