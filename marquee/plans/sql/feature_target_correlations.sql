-- Pearson r of measured features with gross, and of count features with the rating means.
SELECT 'gross' AS target, 'rnTimeMin' AS column_name, CASE WHEN regr_sxx(gross, rnTimeMin) > 0 AND regr_syy(gross, rnTimeMin) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, rnTimeMin) / sqrt(regr_sxx(gross, rnTimeMin) * regr_syy(gross, rnTimeMin)))) END AS r FROM feature_table
UNION ALL
SELECT 'gross' AS target, 'numVotes' AS column_name, CASE WHEN regr_sxx(gross, numVotes) > 0 AND regr_syy(gross, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, numVotes) / sqrt(regr_sxx(gross, numVotes) * regr_syy(gross, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'gross' AS target, 'imdbRtCnt' AS column_name, CASE WHEN regr_sxx(gross, imdbRtCnt) > 0 AND regr_syy(gross, imdbRtCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, imdbRtCnt) / sqrt(regr_sxx(gross, imdbRtCnt) * regr_syy(gross, imdbRtCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'gross' AS target, 'imdbRtBest' AS column_name, CASE WHEN regr_sxx(gross, imdbRtBest) > 0 AND regr_syy(gross, imdbRtBest) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, imdbRtBest) / sqrt(regr_sxx(gross, imdbRtBest) * regr_syy(gross, imdbRtBest)))) END AS r FROM feature_table
UNION ALL
SELECT 'gross' AS target, 'imdbRtWorst' AS column_name, CASE WHEN regr_sxx(gross, imdbRtWorst) > 0 AND regr_syy(gross, imdbRtWorst) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, imdbRtWorst) / sqrt(regr_sxx(gross, imdbRtWorst) * regr_syy(gross, imdbRtWorst)))) END AS r FROM feature_table
UNION ALL
SELECT 'gross' AS target, 'imdbRtAvg' AS column_name, CASE WHEN regr_sxx(gross, imdbRtAvg) > 0 AND regr_syy(gross, imdbRtAvg) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, imdbRtAvg) / sqrt(regr_sxx(gross, imdbRtAvg) * regr_syy(gross, imdbRtAvg)))) END AS r FROM feature_table
UNION ALL
SELECT 'gross' AS target, 'slRateCnt' AS column_name, CASE WHEN regr_sxx(gross, slRateCnt) > 0 AND regr_syy(gross, slRateCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, slRateCnt) / sqrt(regr_sxx(gross, slRateCnt) * regr_syy(gross, slRateCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'gross' AS target, 'slRateAvg' AS column_name, CASE WHEN regr_sxx(gross, slRateAvg) > 0 AND regr_syy(gross, slRateAvg) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, slRateAvg) / sqrt(regr_sxx(gross, slRateAvg) * regr_syy(gross, slRateAvg)))) END AS r FROM feature_table
UNION ALL
SELECT 'gross' AS target, 'gross' AS column_name, CASE WHEN regr_sxx(gross, gross) > 0 AND regr_syy(gross, gross) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(gross, gross) / sqrt(regr_sxx(gross, gross) * regr_syy(gross, gross)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtAvg' AS target, 'imdbRtCnt' AS column_name, CASE WHEN regr_sxx(imdbRtAvg, imdbRtCnt) > 0 AND regr_syy(imdbRtAvg, imdbRtCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, imdbRtCnt) / sqrt(regr_sxx(imdbRtAvg, imdbRtCnt) * regr_syy(imdbRtAvg, imdbRtCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtAvg' AS target, 'numVotes' AS column_name, CASE WHEN regr_sxx(imdbRtAvg, numVotes) > 0 AND regr_syy(imdbRtAvg, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, numVotes) / sqrt(regr_sxx(imdbRtAvg, numVotes) * regr_syy(imdbRtAvg, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'imdbRtAvg' AS target, 'slRateCnt' AS column_name, CASE WHEN regr_sxx(imdbRtAvg, slRateCnt) > 0 AND regr_syy(imdbRtAvg, slRateCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdbRtAvg, slRateCnt) / sqrt(regr_sxx(imdbRtAvg, slRateCnt) * regr_syy(imdbRtAvg, slRateCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'slRateAvg' AS target, 'imdbRtCnt' AS column_name, CASE WHEN regr_sxx(slRateAvg, imdbRtCnt) > 0 AND regr_syy(slRateAvg, imdbRtCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, imdbRtCnt) / sqrt(regr_sxx(slRateAvg, imdbRtCnt) * regr_syy(slRateAvg, imdbRtCnt)))) END AS r FROM feature_table
UNION ALL
SELECT 'slRateAvg' AS target, 'numVotes' AS column_name, CASE WHEN regr_sxx(slRateAvg, numVotes) > 0 AND regr_syy(slRateAvg, numVotes) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, numVotes) / sqrt(regr_sxx(slRateAvg, numVotes) * regr_syy(slRateAvg, numVotes)))) END AS r FROM feature_table
UNION ALL
SELECT 'slRateAvg' AS target, 'slRateCnt' AS column_name, CASE WHEN regr_sxx(slRateAvg, slRateCnt) > 0 AND regr_syy(slRateAvg, slRateCnt) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(slRateAvg, slRateCnt) / sqrt(regr_sxx(slRateAvg, slRateCnt) * regr_syy(slRateAvg, slRateCnt)))) END AS r FROM feature_table
