-- Per title-export column: values NULL, empty or the \N marker.
SELECT 'tconst' AS column_name, count(*) FILTER (WHERE tconst IS NULL OR tconst = '' OR tconst = '\N') AS n_missing FROM title_basics
UNION ALL
SELECT 'titleType' AS column_name, count(*) FILTER (WHERE titleType IS NULL OR titleType = '' OR titleType = '\N') AS n_missing FROM title_basics
UNION ALL
SELECT 'primaryTitle' AS column_name, count(*) FILTER (WHERE primaryTitle IS NULL OR primaryTitle = '' OR primaryTitle = '\N') AS n_missing FROM title_basics
UNION ALL
SELECT 'originalTitle' AS column_name, count(*) FILTER (WHERE originalTitle IS NULL OR originalTitle = '' OR originalTitle = '\N') AS n_missing FROM title_basics
UNION ALL
SELECT 'isAdult' AS column_name, count(*) FILTER (WHERE isAdult IS NULL OR isAdult = '' OR isAdult = '\N') AS n_missing FROM title_basics
UNION ALL
SELECT 'startYear' AS column_name, count(*) FILTER (WHERE startYear IS NULL OR startYear = '' OR startYear = '\N') AS n_missing FROM title_basics
UNION ALL
SELECT 'endYear' AS column_name, count(*) FILTER (WHERE endYear IS NULL OR endYear = '' OR endYear = '\N') AS n_missing FROM title_basics
UNION ALL
SELECT 'runtimeMinutes' AS column_name, count(*) FILTER (WHERE runtimeMinutes IS NULL OR runtimeMinutes = '' OR runtimeMinutes = '\N') AS n_missing FROM title_basics
UNION ALL
SELECT 'genres' AS column_name, count(*) FILTER (WHERE genres IS NULL OR genres = '' OR genres = '\N') AS n_missing FROM title_basics
