SELECT CAST(f[2] AS INTEGER) AS year, count(*) AS n_readings, min(CAST(f[4] AS INTEGER)) AS min_temperature,
       max(CAST(f[4] AS INTEGER)) AS max_temperature, avg(CAST(f[4] AS INTEGER)) AS mean_temperature
FROM (SELECT string_split(line, ',') AS f FROM weather_csv_lines)
WHERE regexp_full_match(f[2], '[0-9]{4}') AND regexp_full_match(f[4], '[+-][0-9]{4}') AND f[4] <> '+9999'
  AND f[5] IN ('0', '1', '4', '5', '9')
GROUP BY 1
