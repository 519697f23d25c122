-- The title export typed: markers to NULL, integers from decimal text, genres as a list.
SELECT tconst, NULLIF(titleType, '\N') AS titleType, NULLIF(primaryTitle, '\N') AS primaryTitle,
       NULLIF(originalTitle, '\N') AS originalTitle,
       CASE WHEN regexp_matches(trim(NULLIF(isAdult, chr(92) || chr(78))), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(trim(NULLIF(isAdult, chr(92) || chr(78))) AS DECIMAL(38,10))) AS INTEGER) END AS isAdult,
       CASE WHEN regexp_matches(trim(NULLIF(startYear, chr(92) || chr(78))), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(trim(NULLIF(startYear, chr(92) || chr(78))) AS DECIMAL(38,10))) AS INTEGER) END AS startYear,
       CASE WHEN regexp_matches(trim(NULLIF(endYear, chr(92) || chr(78))), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(trim(NULLIF(endYear, chr(92) || chr(78))) AS DECIMAL(38,10))) AS INTEGER) END AS endYear,
       CASE WHEN regexp_matches(trim(NULLIF(runtimeMinutes, chr(92) || chr(78))), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(trim(NULLIF(runtimeMinutes, chr(92) || chr(78))) AS DECIMAL(38,10))) AS INTEGER) END AS runtimeMinutes,
       regexp_split_to_array(NULLIF(genres, '\N'), ',\s*') AS genres
FROM title_basics
