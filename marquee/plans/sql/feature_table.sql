-- Encoded movie features: frequency codes for 9 categoricals (NULL gets the label count), numbers NULL -> 0.
SELECT
    a.title, a.title_lowercase AS title_lc,
    coalesce(c1.code, (SELECT count(*) FROM feature_codes WHERE column_name = 'studio'))::DOUBLE AS studio,
    coalesce(c2.code, (SELECT count(*) FROM feature_codes WHERE column_name = 'directors'))::DOUBLE AS directors,
    coalesce(c3.code, (SELECT count(*) FROM feature_codes WHERE column_name = 'contentRating'))::DOUBLE AS contentRate,
    coalesce(a.runtimeMinutes, 0)::DOUBLE AS rnTimeMin,
    coalesce(c4.code, (SELECT count(*) FROM feature_codes WHERE column_name = 'genres'))::DOUBLE AS genres,
    coalesce(c5.code, (SELECT count(*) FROM feature_codes WHERE column_name = 'releaseYear'))::DOUBLE AS rlYr,
    coalesce(c6.code, (SELECT count(*) FROM feature_codes WHERE column_name = 'releaseMonth'))::DOUBLE AS rlMnth,
    coalesce(c7.code, (SELECT count(*) FROM feature_codes WHERE column_name = 'mediaType'))::DOUBLE AS type,
    coalesce(c8.code, (SELECT count(*) FROM feature_codes WHERE column_name = 'primaryName'))::DOUBLE AS primaryName,
    coalesce(c9.code, (SELECT count(*) FROM feature_codes WHERE column_name = 'category'))::DOUBLE AS category,
    coalesce(a.numVotes, 0)::DOUBLE AS numVotes,
    coalesce(a.imdb_ratingCount, 0)::DOUBLE AS imdbRtCnt,
    coalesce(a.imdb_bestRating, 0)::DOUBLE AS imdbRtBest,
    coalesce(a.imdb_worstRating, 0)::DOUBLE AS imdbRtWorst,
    coalesce(a.imdb_averageRating, 0)::DOUBLE AS imdbRtAvg,
    coalesce(a.smallLensRatingCount, 0)::DOUBLE AS slRateCnt,
    coalesce(a.smallLensRatingAvg, 0)::DOUBLE AS slRateAvg,
    coalesce(a.lifetime_gross, 0)::DOUBLE AS gross
FROM feature_source a
LEFT JOIN feature_codes c1 ON c1.column_name = 'studio' AND c1.value = a.studio
LEFT JOIN feature_codes c2 ON c2.column_name = 'directors' AND c2.value = a.directors
LEFT JOIN feature_codes c3 ON c3.column_name = 'contentRating' AND c3.value = a.contentRating
LEFT JOIN feature_codes c4 ON c4.column_name = 'genres' AND c4.value = a.genres
LEFT JOIN feature_codes c5 ON c5.column_name = 'releaseYear' AND c5.value = a.releaseYearText
LEFT JOIN feature_codes c6 ON c6.column_name = 'releaseMonth' AND c6.value = a.releaseMonthText
LEFT JOIN feature_codes c7 ON c7.column_name = 'mediaType' AND c7.value = a.mediaType
LEFT JOIN feature_codes c8 ON c8.column_name = 'primaryName' AND c8.value = a.primaryName
LEFT JOIN feature_codes c9 ON c9.column_name = 'category' AND c9.value = a.category
