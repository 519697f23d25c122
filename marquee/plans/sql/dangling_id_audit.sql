-- References of each link, those to an id that does not exist, and how many ids those are.
WITH refs AS (
    SELECT 'title_ratings' AS from_table, 'tconst' AS from_column, 'title_basics' AS to_table, tconst AS id FROM title_ratings
    UNION ALL SELECT 'title_crew', 'tconst', 'title_basics', tconst FROM title_crew
    UNION ALL SELECT 'title_principals', 'tconst', 'title_basics', tconst FROM title_principals
    UNION ALL SELECT 'name_basics', 'knownForTitles', 'title_basics', unnest(string_split(knownForTitles, ',')) FROM name_basics
    UNION ALL SELECT 'movie_meta', 'imdbId', 'title_basics', imdbId FROM movie_meta
    UNION ALL SELECT 'title_principals', 'nconst', 'name_basics', nconst FROM title_principals
    UNION ALL SELECT 'title_crew', 'directors', 'name_basics', unnest(string_split(directors, ',')) FROM title_crew
    UNION ALL SELECT 'title_crew', 'writers', 'name_basics', unnest(string_split(writers, ',')) FROM title_crew
    UNION ALL SELECT 'lens_ratings', 'movieId', 'lens_movies', CAST(movieId AS VARCHAR) FROM lens_ratings
    UNION ALL SELECT 'lens_tags', 'movieId', 'lens_movies', CAST(movieId AS VARCHAR) FROM lens_tags
), ids AS (
    SELECT 'title_basics' AS to_table, tconst AS id FROM title_basics
    UNION SELECT 'name_basics', nconst FROM name_basics
    UNION SELECT 'lens_movies', CAST(movieId AS VARCHAR) FROM lens_movies
), checked AS (
    SELECT r.*, r.id IS NOT NULL AND r.id NOT IN ('', '\N') AS present, i.id IS NULL AS missing
    FROM refs r LEFT JOIN ids i USING (to_table, id)
)
SELECT from_table, from_column, to_table, count(*) FILTER (WHERE present), count(*) FILTER (WHERE present AND missing),
       count(DISTINCT id) FILTER (WHERE present AND missing)
FROM checked GROUP BY ALL
