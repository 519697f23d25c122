-- Least squares of the site rating on gross over the final table.
SELECT count(*) AS n_rows,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END AS r2
FROM (SELECT CAST(lifetime_gross AS DOUBLE) AS x, imdb_averageRating AS y FROM movies_final
      WHERE lifetime_gross IS NOT NULL AND imdb_averageRating IS NOT NULL)
