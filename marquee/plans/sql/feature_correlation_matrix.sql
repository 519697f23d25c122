-- Upper-triangle Pearson matrix of the 18 encoded features.
SELECT 'studio' AS col_a, 'directors' AS col_b, CASE WHEN regr_sxx(directors, studio) > 0 AND regr_syy(directors, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(directors, studio) / sqrt(regr_sxx(directors, studio) * regr_syy(directors, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'contentRate' AS col_b, CASE WHEN regr_sxx(contentRate, studio) > 0 AND regr_syy(contentRate, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(contentRate, studio) / sqrt(regr_sxx(contentRate, studio) * regr_syy(contentRate, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'rnTimeMin' AS col_b, CASE WHEN regr_sxx(rnTimeMin, studio) > 0 AND regr_syy(rnTimeMin, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rnTimeMin, studio) / sqrt(regr_sxx(rnTimeMin, studio) * regr_syy(rnTimeMin, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'genres' AS col_b, CASE WHEN regr_sxx(genres, studio) > 0 AND regr_syy(genres, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(genres, studio) / sqrt(regr_sxx(genres, studio) * regr_syy(genres, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'rlYr' AS col_b, CASE WHEN regr_sxx(rlYr, studio) > 0 AND regr_syy(rlYr, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlYr, studio) / sqrt(regr_sxx(rlYr, studio) * regr_syy(rlYr, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'rlMnth' AS col_b, CASE WHEN regr_sxx(rlMnth, studio) > 0 AND regr_syy(rlMnth, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlMnth, studio) / sqrt(regr_sxx(rlMnth, studio) * regr_syy(rlMnth, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'type' AS col_b, CASE WHEN regr_sxx(type, studio) > 0 AND regr_syy(type, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type, studio) / sqrt(regr_sxx(type, studio) * regr_syy(type, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'primaryName' AS col_b, CASE WHEN regr_sxx(primaryName, studio) > 0 AND regr_syy(primaryName, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(primaryName, studio) / sqrt(regr_sxx(primaryName, studio) * regr_syy(primaryName, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'category' AS col_b, CASE WHEN regr_sxx(category, studio) > 0 AND regr_syy(category, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(category, studio) / sqrt(regr_sxx(category, studio) * regr_syy(category, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, studio) > 0 AND regr_syy(numVotes, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, studio) / sqrt(regr_sxx(numVotes, studio) * regr_syy(numVotes, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, studio) > 0 AND regr_syy(imdbRtCnt, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, studio) / sqrt(regr_sxx(imdbRtCnt, studio) * regr_syy(imdbRtCnt, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, studio) > 0 AND regr_syy(imdbRtBest, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, studio) / sqrt(regr_sxx(imdbRtBest, studio) * regr_syy(imdbRtBest, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, studio) > 0 AND regr_syy(imdbRtWorst, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, studio) / sqrt(regr_sxx(imdbRtWorst, studio) * regr_syy(imdbRtWorst, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, studio) > 0 AND regr_syy(imdbRtAvg, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, studio) / sqrt(regr_sxx(imdbRtAvg, studio) * regr_syy(imdbRtAvg, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, studio) > 0 AND regr_syy(slRateCnt, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, studio) / sqrt(regr_sxx(slRateCnt, studio) * regr_syy(slRateCnt, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, studio) > 0 AND regr_syy(slRateAvg, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, studio) / sqrt(regr_sxx(slRateAvg, studio) * regr_syy(slRateAvg, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'studio' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, studio) > 0 AND regr_syy(gross, studio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, studio) / sqrt(regr_sxx(gross, studio) * regr_syy(gross, studio)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'contentRate' AS col_b, CASE WHEN regr_sxx(contentRate, directors) > 0 AND regr_syy(contentRate, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(contentRate, directors) / sqrt(regr_sxx(contentRate, directors) * regr_syy(contentRate, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'rnTimeMin' AS col_b, CASE WHEN regr_sxx(rnTimeMin, directors) > 0 AND regr_syy(rnTimeMin, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rnTimeMin, directors) / sqrt(regr_sxx(rnTimeMin, directors) * regr_syy(rnTimeMin, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'genres' AS col_b, CASE WHEN regr_sxx(genres, directors) > 0 AND regr_syy(genres, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(genres, directors) / sqrt(regr_sxx(genres, directors) * regr_syy(genres, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'rlYr' AS col_b, CASE WHEN regr_sxx(rlYr, directors) > 0 AND regr_syy(rlYr, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlYr, directors) / sqrt(regr_sxx(rlYr, directors) * regr_syy(rlYr, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'rlMnth' AS col_b, CASE WHEN regr_sxx(rlMnth, directors) > 0 AND regr_syy(rlMnth, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlMnth, directors) / sqrt(regr_sxx(rlMnth, directors) * regr_syy(rlMnth, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'type' AS col_b, CASE WHEN regr_sxx(type, directors) > 0 AND regr_syy(type, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type, directors) / sqrt(regr_sxx(type, directors) * regr_syy(type, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'primaryName' AS col_b, CASE WHEN regr_sxx(primaryName, directors) > 0 AND regr_syy(primaryName, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(primaryName, directors) / sqrt(regr_sxx(primaryName, directors) * regr_syy(primaryName, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'category' AS col_b, CASE WHEN regr_sxx(category, directors) > 0 AND regr_syy(category, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(category, directors) / sqrt(regr_sxx(category, directors) * regr_syy(category, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, directors) > 0 AND regr_syy(numVotes, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, directors) / sqrt(regr_sxx(numVotes, directors) * regr_syy(numVotes, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, directors) > 0 AND regr_syy(imdbRtCnt, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, directors) / sqrt(regr_sxx(imdbRtCnt, directors) * regr_syy(imdbRtCnt, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, directors) > 0 AND regr_syy(imdbRtBest, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, directors) / sqrt(regr_sxx(imdbRtBest, directors) * regr_syy(imdbRtBest, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, directors) > 0 AND regr_syy(imdbRtWorst, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, directors) / sqrt(regr_sxx(imdbRtWorst, directors) * regr_syy(imdbRtWorst, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, directors) > 0 AND regr_syy(imdbRtAvg, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, directors) / sqrt(regr_sxx(imdbRtAvg, directors) * regr_syy(imdbRtAvg, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, directors) > 0 AND regr_syy(slRateCnt, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, directors) / sqrt(regr_sxx(slRateCnt, directors) * regr_syy(slRateCnt, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, directors) > 0 AND regr_syy(slRateAvg, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, directors) / sqrt(regr_sxx(slRateAvg, directors) * regr_syy(slRateAvg, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'directors' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, directors) > 0 AND regr_syy(gross, directors) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, directors) / sqrt(regr_sxx(gross, directors) * regr_syy(gross, directors)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'rnTimeMin' AS col_b, CASE WHEN regr_sxx(rnTimeMin, contentRate) > 0 AND regr_syy(rnTimeMin, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rnTimeMin, contentRate) / sqrt(regr_sxx(rnTimeMin, contentRate) * regr_syy(rnTimeMin, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'genres' AS col_b, CASE WHEN regr_sxx(genres, contentRate) > 0 AND regr_syy(genres, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(genres, contentRate) / sqrt(regr_sxx(genres, contentRate) * regr_syy(genres, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'rlYr' AS col_b, CASE WHEN regr_sxx(rlYr, contentRate) > 0 AND regr_syy(rlYr, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlYr, contentRate) / sqrt(regr_sxx(rlYr, contentRate) * regr_syy(rlYr, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'rlMnth' AS col_b, CASE WHEN regr_sxx(rlMnth, contentRate) > 0 AND regr_syy(rlMnth, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlMnth, contentRate) / sqrt(regr_sxx(rlMnth, contentRate) * regr_syy(rlMnth, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'type' AS col_b, CASE WHEN regr_sxx(type, contentRate) > 0 AND regr_syy(type, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type, contentRate) / sqrt(regr_sxx(type, contentRate) * regr_syy(type, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'primaryName' AS col_b, CASE WHEN regr_sxx(primaryName, contentRate) > 0 AND regr_syy(primaryName, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(primaryName, contentRate) / sqrt(regr_sxx(primaryName, contentRate) * regr_syy(primaryName, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'category' AS col_b, CASE WHEN regr_sxx(category, contentRate) > 0 AND regr_syy(category, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(category, contentRate) / sqrt(regr_sxx(category, contentRate) * regr_syy(category, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, contentRate) > 0 AND regr_syy(numVotes, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, contentRate) / sqrt(regr_sxx(numVotes, contentRate) * regr_syy(numVotes, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, contentRate) > 0 AND regr_syy(imdbRtCnt, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, contentRate) / sqrt(regr_sxx(imdbRtCnt, contentRate) * regr_syy(imdbRtCnt, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, contentRate) > 0 AND regr_syy(imdbRtBest, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, contentRate) / sqrt(regr_sxx(imdbRtBest, contentRate) * regr_syy(imdbRtBest, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, contentRate) > 0 AND regr_syy(imdbRtWorst, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, contentRate) / sqrt(regr_sxx(imdbRtWorst, contentRate) * regr_syy(imdbRtWorst, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, contentRate) > 0 AND regr_syy(imdbRtAvg, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, contentRate) / sqrt(regr_sxx(imdbRtAvg, contentRate) * regr_syy(imdbRtAvg, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, contentRate) > 0 AND regr_syy(slRateCnt, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, contentRate) / sqrt(regr_sxx(slRateCnt, contentRate) * regr_syy(slRateCnt, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, contentRate) > 0 AND regr_syy(slRateAvg, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, contentRate) / sqrt(regr_sxx(slRateAvg, contentRate) * regr_syy(slRateAvg, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'contentRate' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, contentRate) > 0 AND regr_syy(gross, contentRate) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, contentRate) / sqrt(regr_sxx(gross, contentRate) * regr_syy(gross, contentRate)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'genres' AS col_b, CASE WHEN regr_sxx(genres, rnTimeMin) > 0 AND regr_syy(genres, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(genres, rnTimeMin) / sqrt(regr_sxx(genres, rnTimeMin) * regr_syy(genres, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'rlYr' AS col_b, CASE WHEN regr_sxx(rlYr, rnTimeMin) > 0 AND regr_syy(rlYr, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlYr, rnTimeMin) / sqrt(regr_sxx(rlYr, rnTimeMin) * regr_syy(rlYr, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'rlMnth' AS col_b, CASE WHEN regr_sxx(rlMnth, rnTimeMin) > 0 AND regr_syy(rlMnth, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlMnth, rnTimeMin) / sqrt(regr_sxx(rlMnth, rnTimeMin) * regr_syy(rlMnth, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'type' AS col_b, CASE WHEN regr_sxx(type, rnTimeMin) > 0 AND regr_syy(type, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type, rnTimeMin) / sqrt(regr_sxx(type, rnTimeMin) * regr_syy(type, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'primaryName' AS col_b, CASE WHEN regr_sxx(primaryName, rnTimeMin) > 0 AND regr_syy(primaryName, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(primaryName, rnTimeMin) / sqrt(regr_sxx(primaryName, rnTimeMin) * regr_syy(primaryName, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'category' AS col_b, CASE WHEN regr_sxx(category, rnTimeMin) > 0 AND regr_syy(category, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(category, rnTimeMin) / sqrt(regr_sxx(category, rnTimeMin) * regr_syy(category, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, rnTimeMin) > 0 AND regr_syy(numVotes, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, rnTimeMin) / sqrt(regr_sxx(numVotes, rnTimeMin) * regr_syy(numVotes, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, rnTimeMin) > 0 AND regr_syy(imdbRtCnt, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, rnTimeMin) / sqrt(regr_sxx(imdbRtCnt, rnTimeMin) * regr_syy(imdbRtCnt, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, rnTimeMin) > 0 AND regr_syy(imdbRtBest, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, rnTimeMin) / sqrt(regr_sxx(imdbRtBest, rnTimeMin) * regr_syy(imdbRtBest, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, rnTimeMin) > 0 AND regr_syy(imdbRtWorst, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, rnTimeMin) / sqrt(regr_sxx(imdbRtWorst, rnTimeMin) * regr_syy(imdbRtWorst, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, rnTimeMin) > 0 AND regr_syy(imdbRtAvg, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, rnTimeMin) / sqrt(regr_sxx(imdbRtAvg, rnTimeMin) * regr_syy(imdbRtAvg, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, rnTimeMin) > 0 AND regr_syy(slRateCnt, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, rnTimeMin) / sqrt(regr_sxx(slRateCnt, rnTimeMin) * regr_syy(slRateCnt, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, rnTimeMin) > 0 AND regr_syy(slRateAvg, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, rnTimeMin) / sqrt(regr_sxx(slRateAvg, rnTimeMin) * regr_syy(slRateAvg, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'rnTimeMin' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, rnTimeMin) > 0 AND regr_syy(gross, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, rnTimeMin) / sqrt(regr_sxx(gross, rnTimeMin) * regr_syy(gross, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'rlYr' AS col_b, CASE WHEN regr_sxx(rlYr, genres) > 0 AND regr_syy(rlYr, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlYr, genres) / sqrt(regr_sxx(rlYr, genres) * regr_syy(rlYr, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'rlMnth' AS col_b, CASE WHEN regr_sxx(rlMnth, genres) > 0 AND regr_syy(rlMnth, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlMnth, genres) / sqrt(regr_sxx(rlMnth, genres) * regr_syy(rlMnth, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'type' AS col_b, CASE WHEN regr_sxx(type, genres) > 0 AND regr_syy(type, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type, genres) / sqrt(regr_sxx(type, genres) * regr_syy(type, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'primaryName' AS col_b, CASE WHEN regr_sxx(primaryName, genres) > 0 AND regr_syy(primaryName, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(primaryName, genres) / sqrt(regr_sxx(primaryName, genres) * regr_syy(primaryName, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'category' AS col_b, CASE WHEN regr_sxx(category, genres) > 0 AND regr_syy(category, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(category, genres) / sqrt(regr_sxx(category, genres) * regr_syy(category, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, genres) > 0 AND regr_syy(numVotes, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, genres) / sqrt(regr_sxx(numVotes, genres) * regr_syy(numVotes, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, genres) > 0 AND regr_syy(imdbRtCnt, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, genres) / sqrt(regr_sxx(imdbRtCnt, genres) * regr_syy(imdbRtCnt, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, genres) > 0 AND regr_syy(imdbRtBest, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, genres) / sqrt(regr_sxx(imdbRtBest, genres) * regr_syy(imdbRtBest, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, genres) > 0 AND regr_syy(imdbRtWorst, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, genres) / sqrt(regr_sxx(imdbRtWorst, genres) * regr_syy(imdbRtWorst, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, genres) > 0 AND regr_syy(imdbRtAvg, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, genres) / sqrt(regr_sxx(imdbRtAvg, genres) * regr_syy(imdbRtAvg, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, genres) > 0 AND regr_syy(slRateCnt, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, genres) / sqrt(regr_sxx(slRateCnt, genres) * regr_syy(slRateCnt, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, genres) > 0 AND regr_syy(slRateAvg, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, genres) / sqrt(regr_sxx(slRateAvg, genres) * regr_syy(slRateAvg, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'genres' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, genres) > 0 AND regr_syy(gross, genres) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, genres) / sqrt(regr_sxx(gross, genres) * regr_syy(gross, genres)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'rlMnth' AS col_b, CASE WHEN regr_sxx(rlMnth, rlYr) > 0 AND regr_syy(rlMnth, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(rlMnth, rlYr) / sqrt(regr_sxx(rlMnth, rlYr) * regr_syy(rlMnth, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'type' AS col_b, CASE WHEN regr_sxx(type, rlYr) > 0 AND regr_syy(type, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type, rlYr) / sqrt(regr_sxx(type, rlYr) * regr_syy(type, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'primaryName' AS col_b, CASE WHEN regr_sxx(primaryName, rlYr) > 0 AND regr_syy(primaryName, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(primaryName, rlYr) / sqrt(regr_sxx(primaryName, rlYr) * regr_syy(primaryName, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'category' AS col_b, CASE WHEN regr_sxx(category, rlYr) > 0 AND regr_syy(category, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(category, rlYr) / sqrt(regr_sxx(category, rlYr) * regr_syy(category, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, rlYr) > 0 AND regr_syy(numVotes, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, rlYr) / sqrt(regr_sxx(numVotes, rlYr) * regr_syy(numVotes, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, rlYr) > 0 AND regr_syy(imdbRtCnt, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, rlYr) / sqrt(regr_sxx(imdbRtCnt, rlYr) * regr_syy(imdbRtCnt, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, rlYr) > 0 AND regr_syy(imdbRtBest, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, rlYr) / sqrt(regr_sxx(imdbRtBest, rlYr) * regr_syy(imdbRtBest, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, rlYr) > 0 AND regr_syy(imdbRtWorst, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, rlYr) / sqrt(regr_sxx(imdbRtWorst, rlYr) * regr_syy(imdbRtWorst, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, rlYr) > 0 AND regr_syy(imdbRtAvg, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, rlYr) / sqrt(regr_sxx(imdbRtAvg, rlYr) * regr_syy(imdbRtAvg, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, rlYr) > 0 AND regr_syy(slRateCnt, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, rlYr) / sqrt(regr_sxx(slRateCnt, rlYr) * regr_syy(slRateCnt, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, rlYr) > 0 AND regr_syy(slRateAvg, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, rlYr) / sqrt(regr_sxx(slRateAvg, rlYr) * regr_syy(slRateAvg, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlYr' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, rlYr) > 0 AND regr_syy(gross, rlYr) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, rlYr) / sqrt(regr_sxx(gross, rlYr) * regr_syy(gross, rlYr)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'type' AS col_b, CASE WHEN regr_sxx(type, rlMnth) > 0 AND regr_syy(type, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type, rlMnth) / sqrt(regr_sxx(type, rlMnth) * regr_syy(type, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'primaryName' AS col_b, CASE WHEN regr_sxx(primaryName, rlMnth) > 0 AND regr_syy(primaryName, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(primaryName, rlMnth) / sqrt(regr_sxx(primaryName, rlMnth) * regr_syy(primaryName, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'category' AS col_b, CASE WHEN regr_sxx(category, rlMnth) > 0 AND regr_syy(category, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(category, rlMnth) / sqrt(regr_sxx(category, rlMnth) * regr_syy(category, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, rlMnth) > 0 AND regr_syy(numVotes, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, rlMnth) / sqrt(regr_sxx(numVotes, rlMnth) * regr_syy(numVotes, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, rlMnth) > 0 AND regr_syy(imdbRtCnt, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, rlMnth) / sqrt(regr_sxx(imdbRtCnt, rlMnth) * regr_syy(imdbRtCnt, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, rlMnth) > 0 AND regr_syy(imdbRtBest, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, rlMnth) / sqrt(regr_sxx(imdbRtBest, rlMnth) * regr_syy(imdbRtBest, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, rlMnth) > 0 AND regr_syy(imdbRtWorst, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, rlMnth) / sqrt(regr_sxx(imdbRtWorst, rlMnth) * regr_syy(imdbRtWorst, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, rlMnth) > 0 AND regr_syy(imdbRtAvg, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, rlMnth) / sqrt(regr_sxx(imdbRtAvg, rlMnth) * regr_syy(imdbRtAvg, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, rlMnth) > 0 AND regr_syy(slRateCnt, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, rlMnth) / sqrt(regr_sxx(slRateCnt, rlMnth) * regr_syy(slRateCnt, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, rlMnth) > 0 AND regr_syy(slRateAvg, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, rlMnth) / sqrt(regr_sxx(slRateAvg, rlMnth) * regr_syy(slRateAvg, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'rlMnth' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, rlMnth) > 0 AND regr_syy(gross, rlMnth) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, rlMnth) / sqrt(regr_sxx(gross, rlMnth) * regr_syy(gross, rlMnth)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'primaryName' AS col_b, CASE WHEN regr_sxx(primaryName, type) > 0 AND regr_syy(primaryName, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(primaryName, type) / sqrt(regr_sxx(primaryName, type) * regr_syy(primaryName, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'category' AS col_b, CASE WHEN regr_sxx(category, type) > 0 AND regr_syy(category, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(category, type) / sqrt(regr_sxx(category, type) * regr_syy(category, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, type) > 0 AND regr_syy(numVotes, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, type) / sqrt(regr_sxx(numVotes, type) * regr_syy(numVotes, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, type) > 0 AND regr_syy(imdbRtCnt, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, type) / sqrt(regr_sxx(imdbRtCnt, type) * regr_syy(imdbRtCnt, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, type) > 0 AND regr_syy(imdbRtBest, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, type) / sqrt(regr_sxx(imdbRtBest, type) * regr_syy(imdbRtBest, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, type) > 0 AND regr_syy(imdbRtWorst, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, type) / sqrt(regr_sxx(imdbRtWorst, type) * regr_syy(imdbRtWorst, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, type) > 0 AND regr_syy(imdbRtAvg, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, type) / sqrt(regr_sxx(imdbRtAvg, type) * regr_syy(imdbRtAvg, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, type) > 0 AND regr_syy(slRateCnt, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, type) / sqrt(regr_sxx(slRateCnt, type) * regr_syy(slRateCnt, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, type) > 0 AND regr_syy(slRateAvg, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, type) / sqrt(regr_sxx(slRateAvg, type) * regr_syy(slRateAvg, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'type' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, type) > 0 AND regr_syy(gross, type) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, type) / sqrt(regr_sxx(gross, type) * regr_syy(gross, type)))) END AS r FROM feature_table
UNION ALL
SELECT 'primaryName' AS col_a, 'category' AS col_b, CASE WHEN regr_sxx(category, primaryName) > 0 AND regr_syy(category, primaryName) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(category, primaryName) / sqrt(regr_sxx(category, primaryName) * regr_syy(category, primaryName)))) END AS r FROM feature_table
UNION ALL
SELECT 'primaryName' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, primaryName) > 0 AND regr_syy(numVotes, primaryName) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, primaryName) / sqrt(regr_sxx(numVotes, primaryName) * regr_syy(numVotes, primaryName)))) END AS r FROM feature_table
UNION ALL
SELECT 'primaryName' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, primaryName) > 0 AND regr_syy(imdbRtCnt, primaryName) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, primaryName) / sqrt(regr_sxx(imdbRtCnt, primaryName) * regr_syy(imdbRtCnt, primaryName)))) END AS r FROM feature_table
UNION ALL
SELECT 'primaryName' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, primaryName) > 0 AND regr_syy(imdbRtBest, primaryName) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, primaryName) / sqrt(regr_sxx(imdbRtBest, primaryName) * regr_syy(imdbRtBest, primaryName)))) END AS r FROM feature_table
UNION ALL
SELECT 'primaryName' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, primaryName) > 0 AND regr_syy(imdbRtWorst, primaryName) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, primaryName) / sqrt(regr_sxx(imdbRtWorst, primaryName) * regr_syy(imdbRtWorst, primaryName)))) END AS r FROM feature_table
UNION ALL
SELECT 'primaryName' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, primaryName) > 0 AND regr_syy(imdbRtAvg, primaryName) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, primaryName) / sqrt(regr_sxx(imdbRtAvg, primaryName) * regr_syy(imdbRtAvg, primaryName)))) END AS r FROM feature_table
UNION ALL
SELECT 'primaryName' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, primaryName) > 0 AND regr_syy(slRateCnt, primaryName) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, primaryName) / sqrt(regr_sxx(slRateCnt, primaryName) * regr_syy(slRateCnt, primaryName)))) END AS r FROM feature_table
UNION ALL
SELECT 'primaryName' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, primaryName) > 0 AND regr_syy(slRateAvg, primaryName) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, primaryName) / sqrt(regr_sxx(slRateAvg, primaryName) * regr_syy(slRateAvg, primaryName)))) END AS r FROM feature_table
UNION ALL
SELECT 'primaryName' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, primaryName) > 0 AND regr_syy(gross, primaryName) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, primaryName) / sqrt(regr_sxx(gross, primaryName) * regr_syy(gross, primaryName)))) END AS r FROM feature_table
UNION ALL
SELECT 'category' AS col_a, 'numVotes' AS col_b, CASE WHEN regr_sxx(numVotes, category) > 0 AND regr_syy(numVotes, category) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(numVotes, category) / sqrt(regr_sxx(numVotes, category) * regr_syy(numVotes, category)))) END AS r FROM feature_table
UNION ALL
SELECT 'category' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, category) > 0 AND regr_syy(imdbRtCnt, category) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, category) / sqrt(regr_sxx(imdbRtCnt, category) * regr_syy(imdbRtCnt, category)))) END AS r FROM feature_table
UNION ALL
SELECT 'category' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, category) > 0 AND regr_syy(imdbRtBest, category) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, category) / sqrt(regr_sxx(imdbRtBest, category) * regr_syy(imdbRtBest, category)))) END AS r FROM feature_table
UNION ALL
SELECT 'category' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, category) > 0 AND regr_syy(imdbRtWorst, category) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, category) / sqrt(regr_sxx(imdbRtWorst, category) * regr_syy(imdbRtWorst, category)))) END AS r FROM feature_table
UNION ALL
SELECT 'category' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, category) > 0 AND regr_syy(imdbRtAvg, category) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, category) / sqrt(regr_sxx(imdbRtAvg, category) * regr_syy(imdbRtAvg, category)))) END AS r FROM feature_table
UNION ALL
SELECT 'category' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, category) > 0 AND regr_syy(slRateCnt, category) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, category) / sqrt(regr_sxx(slRateCnt, category) * regr_syy(slRateCnt, category)))) END AS r FROM feature_table
UNION ALL
SELECT 'category' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, category) > 0 AND regr_syy(slRateAvg, category) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, category) / sqrt(regr_sxx(slRateAvg, category) * regr_syy(slRateAvg, category)))) END AS r FROM feature_table
UNION ALL
SELECT 'category' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, category) > 0 AND regr_syy(gross, category) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, category) / sqrt(regr_sxx(gross, category) * regr_syy(gross, category)))) END AS r FROM feature_table
UNION ALL
SELECT 'numVotes' AS col_a, 'imdbRtCnt' AS col_b, CASE WHEN regr_sxx(imdbRtCnt, numVotes) > 0 AND regr_syy(imdbRtCnt, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtCnt, numVotes) / sqrt(regr_sxx(imdbRtCnt, numVotes) * regr_syy(imdbRtCnt, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'numVotes' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, numVotes) > 0 AND regr_syy(imdbRtBest, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, numVotes) / sqrt(regr_sxx(imdbRtBest, numVotes) * regr_syy(imdbRtBest, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'numVotes' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, numVotes) > 0 AND regr_syy(imdbRtWorst, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, numVotes) / sqrt(regr_sxx(imdbRtWorst, numVotes) * regr_syy(imdbRtWorst, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'numVotes' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, numVotes) > 0 AND regr_syy(imdbRtAvg, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, numVotes) / sqrt(regr_sxx(imdbRtAvg, numVotes) * regr_syy(imdbRtAvg, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'numVotes' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, numVotes) > 0 AND regr_syy(slRateCnt, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, numVotes) / sqrt(regr_sxx(slRateCnt, numVotes) * regr_syy(slRateCnt, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'numVotes' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, numVotes) > 0 AND regr_syy(slRateAvg, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, numVotes) / sqrt(regr_sxx(slRateAvg, numVotes) * regr_syy(slRateAvg, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'numVotes' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, numVotes) > 0 AND regr_syy(gross, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, numVotes) / sqrt(regr_sxx(gross, numVotes) * regr_syy(gross, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtCnt' AS col_a, 'imdbRtBest' AS col_b, CASE WHEN regr_sxx(imdbRtBest, imdbRtCnt) > 0 AND regr_syy(imdbRtBest, imdbRtCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtBest, imdbRtCnt) / sqrt(regr_sxx(imdbRtBest, imdbRtCnt) * regr_syy(imdbRtBest, imdbRtCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtCnt' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, imdbRtCnt) > 0 AND regr_syy(imdbRtWorst, imdbRtCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, imdbRtCnt) / sqrt(regr_sxx(imdbRtWorst, imdbRtCnt) * regr_syy(imdbRtWorst, imdbRtCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtCnt' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, imdbRtCnt) > 0 AND regr_syy(imdbRtAvg, imdbRtCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, imdbRtCnt) / sqrt(regr_sxx(imdbRtAvg, imdbRtCnt) * regr_syy(imdbRtAvg, imdbRtCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtCnt' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, imdbRtCnt) > 0 AND regr_syy(slRateCnt, imdbRtCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, imdbRtCnt) / sqrt(regr_sxx(slRateCnt, imdbRtCnt) * regr_syy(slRateCnt, imdbRtCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtCnt' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, imdbRtCnt) > 0 AND regr_syy(slRateAvg, imdbRtCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, imdbRtCnt) / sqrt(regr_sxx(slRateAvg, imdbRtCnt) * regr_syy(slRateAvg, imdbRtCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtCnt' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, imdbRtCnt) > 0 AND regr_syy(gross, imdbRtCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, imdbRtCnt) / sqrt(regr_sxx(gross, imdbRtCnt) * regr_syy(gross, imdbRtCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtBest' AS col_a, 'imdbRtWorst' AS col_b, CASE WHEN regr_sxx(imdbRtWorst, imdbRtBest) > 0 AND regr_syy(imdbRtWorst, imdbRtBest) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtWorst, imdbRtBest) / sqrt(regr_sxx(imdbRtWorst, imdbRtBest) * regr_syy(imdbRtWorst, imdbRtBest)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtBest' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, imdbRtBest) > 0 AND regr_syy(imdbRtAvg, imdbRtBest) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, imdbRtBest) / sqrt(regr_sxx(imdbRtAvg, imdbRtBest) * regr_syy(imdbRtAvg, imdbRtBest)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtBest' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, imdbRtBest) > 0 AND regr_syy(slRateCnt, imdbRtBest) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, imdbRtBest) / sqrt(regr_sxx(slRateCnt, imdbRtBest) * regr_syy(slRateCnt, imdbRtBest)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtBest' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, imdbRtBest) > 0 AND regr_syy(slRateAvg, imdbRtBest) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, imdbRtBest) / sqrt(regr_sxx(slRateAvg, imdbRtBest) * regr_syy(slRateAvg, imdbRtBest)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtBest' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, imdbRtBest) > 0 AND regr_syy(gross, imdbRtBest) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, imdbRtBest) / sqrt(regr_sxx(gross, imdbRtBest) * regr_syy(gross, imdbRtBest)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtWorst' AS col_a, 'imdbRtAvg' AS col_b, CASE WHEN regr_sxx(imdbRtAvg, imdbRtWorst) > 0 AND regr_syy(imdbRtAvg, imdbRtWorst) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, imdbRtWorst) / sqrt(regr_sxx(imdbRtAvg, imdbRtWorst) * regr_syy(imdbRtAvg, imdbRtWorst)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtWorst' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, imdbRtWorst) > 0 AND regr_syy(slRateCnt, imdbRtWorst) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, imdbRtWorst) / sqrt(regr_sxx(slRateCnt, imdbRtWorst) * regr_syy(slRateCnt, imdbRtWorst)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtWorst' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, imdbRtWorst) > 0 AND regr_syy(slRateAvg, imdbRtWorst) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, imdbRtWorst) / sqrt(regr_sxx(slRateAvg, imdbRtWorst) * regr_syy(slRateAvg, imdbRtWorst)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtWorst' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, imdbRtWorst) > 0 AND regr_syy(gross, imdbRtWorst) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, imdbRtWorst) / sqrt(regr_sxx(gross, imdbRtWorst) * regr_syy(gross, imdbRtWorst)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtAvg' AS col_a, 'slRateCnt' AS col_b, CASE WHEN regr_sxx(slRateCnt, imdbRtAvg) > 0 AND regr_syy(slRateCnt, imdbRtAvg) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateCnt, imdbRtAvg) / sqrt(regr_sxx(slRateCnt, imdbRtAvg) * regr_syy(slRateCnt, imdbRtAvg)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtAvg' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, imdbRtAvg) > 0 AND regr_syy(slRateAvg, imdbRtAvg) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, imdbRtAvg) / sqrt(regr_sxx(slRateAvg, imdbRtAvg) * regr_syy(slRateAvg, imdbRtAvg)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtAvg' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, imdbRtAvg) > 0 AND regr_syy(gross, imdbRtAvg) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, imdbRtAvg) / sqrt(regr_sxx(gross, imdbRtAvg) * regr_syy(gross, imdbRtAvg)))) END AS r FROM feature_table
UNION ALL
SELECT 'slRateCnt' AS col_a, 'slRateAvg' AS col_b, CASE WHEN regr_sxx(slRateAvg, slRateCnt) > 0 AND regr_syy(slRateAvg, slRateCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, slRateCnt) / sqrt(regr_sxx(slRateAvg, slRateCnt) * regr_syy(slRateAvg, slRateCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'slRateCnt' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, slRateCnt) > 0 AND regr_syy(gross, slRateCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, slRateCnt) / sqrt(regr_sxx(gross, slRateCnt) * regr_syy(gross, slRateCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'slRateAvg' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, slRateAvg) > 0 AND regr_syy(gross, slRateAvg) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, slRateAvg) / sqrt(regr_sxx(gross, slRateAvg) * regr_syy(gross, slRateAvg)))) END AS r FROM feature_table
