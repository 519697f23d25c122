-- Pearson r among release month, gross and rating over complete final-table rows.
SELECT 'releaseMonth' AS col_a, 'lifetime_gross' AS col_b, count(*) AS n_rows, CASE WHEN regr_sxx(CAST(lifetime_gross AS DOUBLE), CAST(releaseMonth AS DOUBLE)) > 0 AND regr_syy(CAST(lifetime_gross AS DOUBLE), CAST(releaseMonth AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(lifetime_gross AS DOUBLE), CAST(releaseMonth AS DOUBLE)) / sqrt(regr_sxx(CAST(lifetime_gross AS DOUBLE), CAST(releaseMonth AS DOUBLE)) * regr_syy(CAST(lifetime_gross AS DOUBLE), CAST(releaseMonth AS DOUBLE))))) END AS r
FROM movies_final WHERE releaseMonth IS NOT NULL AND lifetime_gross IS NOT NULL AND imdb_averageRating IS NOT NULL
UNION ALL
SELECT 'releaseMonth' AS col_a, 'imdb_averageRating' AS col_b, count(*) AS n_rows, CASE WHEN regr_sxx(CAST(imdb_averageRating AS DOUBLE), CAST(releaseMonth AS DOUBLE)) > 0 AND regr_syy(CAST(imdb_averageRating AS DOUBLE), CAST(releaseMonth AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(imdb_averageRating AS DOUBLE), CAST(releaseMonth AS DOUBLE)) / sqrt(regr_sxx(CAST(imdb_averageRating AS DOUBLE), CAST(releaseMonth AS DOUBLE)) * regr_syy(CAST(imdb_averageRating AS DOUBLE), CAST(releaseMonth AS DOUBLE))))) END AS r
FROM movies_final WHERE releaseMonth IS NOT NULL AND lifetime_gross IS NOT NULL AND imdb_averageRating IS NOT NULL
UNION ALL
SELECT 'lifetime_gross' AS col_a, 'imdb_averageRating' AS col_b, count(*) AS n_rows, CASE WHEN regr_sxx(CAST(imdb_averageRating AS DOUBLE), CAST(lifetime_gross AS DOUBLE)) > 0 AND regr_syy(CAST(imdb_averageRating AS DOUBLE), CAST(lifetime_gross AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(imdb_averageRating AS DOUBLE), CAST(lifetime_gross AS DOUBLE)) / sqrt(regr_sxx(CAST(imdb_averageRating AS DOUBLE), CAST(lifetime_gross AS DOUBLE)) * regr_syy(CAST(imdb_averageRating AS DOUBLE), CAST(lifetime_gross AS DOUBLE))))) END AS r
FROM movies_final WHERE releaseMonth IS NOT NULL AND lifetime_gross IS NOT NULL AND imdb_averageRating IS NOT NULL
