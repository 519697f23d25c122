-- Per year: lines valid, missing, of bad quality or unreadable.
SELECT year, count(*) AS n_lines,
       count(*) FILTER (WHERE cls = 'valid') AS n_valid, count(*) FILTER (WHERE cls = 'missing') AS n_missing,
       count(*) FILTER (WHERE cls = 'bad_quality') AS n_bad_quality, count(*) FILTER (WHERE cls = 'unreadable') AS n_unreadable
FROM (SELECT year, CASE WHEN length(line) < 43 OR temperature IS NULL OR quality IS NULL THEN 'unreadable'
                        WHEN temperature = 9999 THEN 'missing'
                        WHEN quality NOT IN (0, 1, 4, 5, 9) THEN 'bad_quality' ELSE 'valid' END AS cls
      FROM weather_readings)
GROUP BY year
