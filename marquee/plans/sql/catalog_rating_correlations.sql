-- Pearson r of catalog numerics with the rating, NULL read as 0.
SELECT 'isAdult' AS column_name, CASE WHEN regr_sxx(coalesce(averageRating, 0)::DOUBLE, coalesce(isAdult, 0)::DOUBLE) > 0 AND regr_syy(coalesce(averageRating, 0)::DOUBLE, coalesce(isAdult, 0)::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(coalesce(averageRating, 0)::DOUBLE, coalesce(isAdult, 0)::DOUBLE) / sqrt(regr_sxx(coalesce(averageRating, 0)::DOUBLE, coalesce(isAdult, 0)::DOUBLE) * regr_syy(coalesce(averageRating, 0)::DOUBLE, coalesce(isAdult, 0)::DOUBLE)))) END AS r FROM title_catalog
UNION ALL
SELECT 'numVotes' AS column_name, CASE WHEN regr_sxx(coalesce(averageRating, 0)::DOUBLE, coalesce(numVotes, 0)::DOUBLE) > 0 AND regr_syy(coalesce(averageRating, 0)::DOUBLE, coalesce(numVotes, 0)::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(coalesce(averageRating, 0)::DOUBLE, coalesce(numVotes, 0)::DOUBLE) / sqrt(regr_sxx(coalesce(averageRating, 0)::DOUBLE, coalesce(numVotes, 0)::DOUBLE) * regr_syy(coalesce(averageRating, 0)::DOUBLE, coalesce(numVotes, 0)::DOUBLE)))) END AS r FROM title_catalog
UNION ALL
SELECT 'startYear' AS column_name, CASE WHEN regr_sxx(coalesce(averageRating, 0)::DOUBLE, coalesce(startYear, 0)::DOUBLE) > 0 AND regr_syy(coalesce(averageRating, 0)::DOUBLE, coalesce(startYear, 0)::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(coalesce(averageRating, 0)::DOUBLE, coalesce(startYear, 0)::DOUBLE) / sqrt(regr_sxx(coalesce(averageRating, 0)::DOUBLE, coalesce(startYear, 0)::DOUBLE) * regr_syy(coalesce(averageRating, 0)::DOUBLE, coalesce(startYear, 0)::DOUBLE)))) END AS r FROM title_catalog
UNION ALL
SELECT 'runtimeMinutes' AS column_name, CASE WHEN regr_sxx(coalesce(averageRating, 0)::DOUBLE, coalesce(runtimeMinutes, 0)::DOUBLE) > 0 AND regr_syy(coalesce(averageRating, 0)::DOUBLE, coalesce(runtimeMinutes, 0)::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(coalesce(averageRating, 0)::DOUBLE, coalesce(runtimeMinutes, 0)::DOUBLE) / sqrt(regr_sxx(coalesce(averageRating, 0)::DOUBLE, coalesce(runtimeMinutes, 0)::DOUBLE) * regr_syy(coalesce(averageRating, 0)::DOUBLE, coalesce(runtimeMinutes, 0)::DOUBLE)))) END AS r FROM title_catalog
