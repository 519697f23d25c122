-- The nine measured features rescaled to [0, 1] (0 when constant).
SELECT title, title_lc,
    CASE WHEN (SELECT max(rnTimeMin) - min(rnTimeMin) FROM feature_table) > 0 THEN (rnTimeMin - (SELECT min(rnTimeMin) FROM feature_table)) / (SELECT max(rnTimeMin) - min(rnTimeMin) FROM feature_table) ELSE 0.0 END AS rnTimeMin,
    CASE WHEN (SELECT max(numVotes) - min(numVotes) FROM feature_table) > 0 THEN (numVotes - (SELECT min(numVotes) FROM feature_table)) / (SELECT max(numVotes) - min(numVotes) FROM feature_table) ELSE 0.0 END AS numVotes,
    CASE WHEN (SELECT max(imdbRtCnt) - min(imdbRtCnt) FROM feature_table) > 0 THEN (imdbRtCnt - (SELECT min(imdbRtCnt) FROM feature_table)) / (SELECT max(imdbRtCnt) - min(imdbRtCnt) FROM feature_table) ELSE 0.0 END AS imdbRtCnt,
    CASE WHEN (SELECT max(imdbRtBest) - min(imdbRtBest) FROM feature_table) > 0 THEN (imdbRtBest - (SELECT min(imdbRtBest) FROM feature_table)) / (SELECT max(imdbRtBest) - min(imdbRtBest) FROM feature_table) ELSE 0.0 END AS imdbRtBest,
    CASE WHEN (SELECT max(imdbRtWorst) - min(imdbRtWorst) FROM feature_table) > 0 THEN (imdbRtWorst - (SELECT min(imdbRtWorst) FROM feature_table)) / (SELECT max(imdbRtWorst) - min(imdbRtWorst) FROM feature_table) ELSE 0.0 END AS imdbRtWorst,
    CASE WHEN (SELECT max(imdbRtAvg) - min(imdbRtAvg) FROM feature_table) > 0 THEN (imdbRtAvg - (SELECT min(imdbRtAvg) FROM feature_table)) / (SELECT max(imdbRtAvg) - min(imdbRtAvg) FROM feature_table) ELSE 0.0 END AS imdbRtAvg,
    CASE WHEN (SELECT max(slRateCnt) - min(slRateCnt) FROM feature_table) > 0 THEN (slRateCnt - (SELECT min(slRateCnt) FROM feature_table)) / (SELECT max(slRateCnt) - min(slRateCnt) FROM feature_table) ELSE 0.0 END AS slRateCnt,
    CASE WHEN (SELECT max(slRateAvg) - min(slRateAvg) FROM feature_table) > 0 THEN (slRateAvg - (SELECT min(slRateAvg) FROM feature_table)) / (SELECT max(slRateAvg) - min(slRateAvg) FROM feature_table) ELSE 0.0 END AS slRateAvg,
    CASE WHEN (SELECT max(gross) - min(gross) FROM feature_table) > 0 THEN (gross - (SELECT min(gross) FROM feature_table)) / (SELECT max(gross) - min(gross) FROM feature_table) ELSE 0.0 END AS gross
FROM feature_table
