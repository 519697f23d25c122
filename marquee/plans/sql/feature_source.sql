-- Analysis rows with release year as decimal text and month as integer text, for encoding.
SELECT *, CAST(CAST(releaseYear AS DOUBLE) AS VARCHAR) AS releaseYearText, CAST(releaseMonth AS VARCHAR) AS releaseMonthText
FROM analysis_table
