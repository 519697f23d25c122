-- Weather lines with year, temperature and quality parsed from fixed positions.
SELECT line,
    CASE WHEN length(line) >= 19 AND regexp_full_match(substring(line, 16, 4), '[0-9]{4}')
         THEN CAST(substring(line, 16, 4) AS INTEGER) END AS year,
    CASE WHEN length(line) >= 42 AND regexp_full_match(substring(line, 38, 5), '[+-][0-9]{4}')
         THEN CAST(substring(line, 38, 5) AS INTEGER) END AS temperature,
    CASE WHEN length(line) >= 43 AND regexp_full_match(substring(line, 43, 1), '[0-9]')
         THEN CAST(substring(line, 43, 1) AS INTEGER) END AS quality
FROM weather_lines
