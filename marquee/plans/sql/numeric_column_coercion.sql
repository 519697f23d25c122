-- Per title-export column: present values, values that are not decimal numbers, and whether all convert.
SELECT 'tconst' AS column_name, count(*) FILTER (WHERE tconst IS NOT NULL AND tconst <> '\N') AS n_present,
       count(*) FILTER (WHERE tconst IS NOT NULL AND tconst <> '\N' AND NOT regexp_matches(trim(tconst), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_unconvertible,
       count(*) FILTER (WHERE tconst IS NOT NULL AND tconst <> '\N' AND NOT regexp_matches(trim(tconst), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 AS is_numeric
FROM title_basics
UNION ALL
SELECT 'titleType' AS column_name, count(*) FILTER (WHERE titleType IS NOT NULL AND titleType <> '\N') AS n_present,
       count(*) FILTER (WHERE titleType IS NOT NULL AND titleType <> '\N' AND NOT regexp_matches(trim(titleType), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_unconvertible,
       count(*) FILTER (WHERE titleType IS NOT NULL AND titleType <> '\N' AND NOT regexp_matches(trim(titleType), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 AS is_numeric
FROM title_basics
UNION ALL
SELECT 'primaryTitle' AS column_name, count(*) FILTER (WHERE primaryTitle IS NOT NULL AND primaryTitle <> '\N') AS n_present,
       count(*) FILTER (WHERE primaryTitle IS NOT NULL AND primaryTitle <> '\N' AND NOT regexp_matches(trim(primaryTitle), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_unconvertible,
       count(*) FILTER (WHERE primaryTitle IS NOT NULL AND primaryTitle <> '\N' AND NOT regexp_matches(trim(primaryTitle), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 AS is_numeric
FROM title_basics
UNION ALL
SELECT 'originalTitle' AS column_name, count(*) FILTER (WHERE originalTitle IS NOT NULL AND originalTitle <> '\N') AS n_present,
       count(*) FILTER (WHERE originalTitle IS NOT NULL AND originalTitle <> '\N' AND NOT regexp_matches(trim(originalTitle), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_unconvertible,
       count(*) FILTER (WHERE originalTitle IS NOT NULL AND originalTitle <> '\N' AND NOT regexp_matches(trim(originalTitle), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 AS is_numeric
FROM title_basics
UNION ALL
SELECT 'isAdult' AS column_name, count(*) FILTER (WHERE isAdult IS NOT NULL AND isAdult <> '\N') AS n_present,
       count(*) FILTER (WHERE isAdult IS NOT NULL AND isAdult <> '\N' AND NOT regexp_matches(trim(isAdult), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_unconvertible,
       count(*) FILTER (WHERE isAdult IS NOT NULL AND isAdult <> '\N' AND NOT regexp_matches(trim(isAdult), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 AS is_numeric
FROM title_basics
UNION ALL
SELECT 'startYear' AS column_name, count(*) FILTER (WHERE startYear IS NOT NULL AND startYear <> '\N') AS n_present,
       count(*) FILTER (WHERE startYear IS NOT NULL AND startYear <> '\N' AND NOT regexp_matches(trim(startYear), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_unconvertible,
       count(*) FILTER (WHERE startYear IS NOT NULL AND startYear <> '\N' AND NOT regexp_matches(trim(startYear), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 AS is_numeric
FROM title_basics
UNION ALL
SELECT 'endYear' AS column_name, count(*) FILTER (WHERE endYear IS NOT NULL AND endYear <> '\N') AS n_present,
       count(*) FILTER (WHERE endYear IS NOT NULL AND endYear <> '\N' AND NOT regexp_matches(trim(endYear), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_unconvertible,
       count(*) FILTER (WHERE endYear IS NOT NULL AND endYear <> '\N' AND NOT regexp_matches(trim(endYear), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 AS is_numeric
FROM title_basics
UNION ALL
SELECT 'runtimeMinutes' AS column_name, count(*) FILTER (WHERE runtimeMinutes IS NOT NULL AND runtimeMinutes <> '\N') AS n_present,
       count(*) FILTER (WHERE runtimeMinutes IS NOT NULL AND runtimeMinutes <> '\N' AND NOT regexp_matches(trim(runtimeMinutes), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_unconvertible,
       count(*) FILTER (WHERE runtimeMinutes IS NOT NULL AND runtimeMinutes <> '\N' AND NOT regexp_matches(trim(runtimeMinutes), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 AS is_numeric
FROM title_basics
UNION ALL
SELECT 'genres' AS column_name, count(*) FILTER (WHERE genres IS NOT NULL AND genres <> '\N') AS n_present,
       count(*) FILTER (WHERE genres IS NOT NULL AND genres <> '\N' AND NOT regexp_matches(trim(genres), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_unconvertible,
       count(*) FILTER (WHERE genres IS NOT NULL AND genres <> '\N' AND NOT regexp_matches(trim(genres), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 AS is_numeric
FROM title_basics
