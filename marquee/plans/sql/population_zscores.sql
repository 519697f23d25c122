-- The nine measured features as population z-scores (0 when constant).
SELECT title, title_lc,
    CASE WHEN (SELECT stddev_pop(rnTimeMin) FROM feature_table) > 0 THEN (rnTimeMin - (SELECT avg(rnTimeMin) FROM feature_table)) / (SELECT stddev_pop(rnTimeMin) FROM feature_table) ELSE 0.0 END AS rnTimeMin,
    CASE WHEN (SELECT stddev_pop(numVotes) FROM feature_table) > 0 THEN (numVotes - (SELECT avg(numVotes) FROM feature_table)) / (SELECT stddev_pop(numVotes) FROM feature_table) ELSE 0.0 END AS numVotes,
    CASE WHEN (SELECT stddev_pop(imdbRtCnt) FROM feature_table) > 0 THEN (imdbRtCnt - (SELECT avg(imdbRtCnt) FROM feature_table)) / (SELECT stddev_pop(imdbRtCnt) FROM feature_table) ELSE 0.0 END AS imdbRtCnt,
    CASE WHEN (SELECT stddev_pop(imdbRtBest) FROM feature_table) > 0 THEN (imdbRtBest - (SELECT avg(imdbRtBest) FROM feature_table)) / (SELECT stddev_pop(imdbRtBest) FROM feature_table) ELSE 0.0 END AS imdbRtBest,
    CASE WHEN (SELECT stddev_pop(imdbRtWorst) FROM feature_table) > 0 THEN (imdbRtWorst - (SELECT avg(imdbRtWorst) FROM feature_table)) / (SELECT stddev_pop(imdbRtWorst) FROM feature_table) ELSE 0.0 END AS imdbRtWorst,
    CASE WHEN (SELECT stddev_pop(imdbRtAvg) FROM feature_table) > 0 THEN (imdbRtAvg - (SELECT avg(imdbRtAvg) FROM feature_table)) / (SELECT stddev_pop(imdbRtAvg) FROM feature_table) ELSE 0.0 END AS imdbRtAvg,
    CASE WHEN (SELECT stddev_pop(slRateCnt) FROM feature_table) > 0 THEN (slRateCnt - (SELECT avg(slRateCnt) FROM feature_table)) / (SELECT stddev_pop(slRateCnt) FROM feature_table) ELSE 0.0 END AS slRateCnt,
    CASE WHEN (SELECT stddev_pop(slRateAvg) FROM feature_table) > 0 THEN (slRateAvg - (SELECT avg(slRateAvg) FROM feature_table)) / (SELECT stddev_pop(slRateAvg) FROM feature_table) ELSE 0.0 END AS slRateAvg,
    CASE WHEN (SELECT stddev_pop(gross) FROM feature_table) > 0 THEN (gross - (SELECT avg(gross) FROM feature_table)) / (SELECT stddev_pop(gross) FROM feature_table) ELSE 0.0 END AS gross
FROM feature_table
