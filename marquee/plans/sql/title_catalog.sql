-- The title catalog: rated movies and TV movies with crew, lead credit and lead name.
-- Integer columns: trimmed decimal text truncated toward zero, anything else NULL.
SELECT
    p.nconst,
    b.tconst,
    b.titleType,
    b.primaryTitle,
    b.originalTitle,
    b.genres,
    CASE WHEN regexp_matches(trim(r.numVotes), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(TRY_CAST(trim(r.numVotes) AS DECIMAL(38,10))) AS INTEGER) END AS numVotes,
    c.directors,
    c.writers,
    p.category,
    n.primaryName,
    CASE WHEN regexp_matches(trim(b.startYear), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(TRY_CAST(trim(b.startYear) AS DECIMAL(38,10))) AS INTEGER) END AS startYear,
    CASE WHEN regexp_matches(trim(b.runtimeMinutes), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(TRY_CAST(trim(b.runtimeMinutes) AS DECIMAL(38,10))) AS INTEGER) END AS runtimeMinutes,
    CASE WHEN regexp_matches(trim(r.averageRating), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(TRY_CAST(trim(r.averageRating) AS DECIMAL(38,10))) AS INTEGER) END AS averageRating,
    CASE WHEN regexp_matches(trim(b.isAdult), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(TRY_CAST(trim(b.isAdult) AS DECIMAL(38,10))) AS INTEGER) END AS isAdult
FROM (
    SELECT tconst, NULLIF(titleType, '\N') AS titleType, NULLIF(primaryTitle, '\N') AS primaryTitle,
           NULLIF(originalTitle, '\N') AS originalTitle, NULLIF(isAdult, '\N') AS isAdult,
           NULLIF(startYear, '\N') AS startYear, NULLIF(runtimeMinutes, '\N') AS runtimeMinutes,
           NULLIF(genres, '\N') AS genres
    FROM title_basics
) b
JOIN (
    SELECT tconst, NULLIF(averageRating, '\N') AS averageRating, NULLIF(numVotes, '\N') AS numVotes
    FROM title_ratings
) r ON r.tconst = b.tconst
LEFT JOIN (
    SELECT tconst, NULLIF(directors, '\N') AS directors, NULLIF(writers, '\N') AS writers FROM title_crew
) c ON c.tconst = b.tconst
LEFT JOIN (
    SELECT tconst, NULLIF(nconst, '\N') AS nconst, NULLIF(category, '\N') AS category
    FROM title_principals WHERE ordering = '1'
) p ON p.tconst = b.tconst
LEFT JOIN (
    SELECT nconst, NULLIF(primaryName, '\N') AS primaryName FROM name_basics
) n ON n.nconst = p.nconst
WHERE b.titleType IN ('movie', 'tvMovie') AND b.primaryTitle IS NOT NULL AND r.averageRating IS NOT NULL
