-- Share of the variation in gross that lies between the groups of each factor.
WITH values_long AS (
    SELECT 'studio' AS factor, studio AS value, lifetime_gross AS gross FROM movies_final
    UNION ALL SELECT 'releaseYear', CAST(releaseYear AS VARCHAR), lifetime_gross FROM movies_final
    UNION ALL SELECT 'releaseMonth', CAST(releaseMonth AS VARCHAR), lifetime_gross FROM movies_final
    UNION ALL SELECT 'contentRating', contentRating, lifetime_gross FROM movies_final
    UNION ALL SELECT 'genres', genres, lifetime_gross FROM movies_final
    UNION ALL SELECT 'directors', directors, lifetime_gross FROM movies_final
    UNION ALL SELECT 'primaryName', primaryName, lifetime_gross FROM movies_final
), present AS (
    SELECT *, avg(gross) OVER (PARTITION BY factor) AS mean, avg(gross) OVER (PARTITION BY factor, value) AS group_mean
    FROM values_long WHERE value IS NOT NULL AND gross IS NOT NULL
), sums AS (
    SELECT f.factor, count(gross) AS n, count(DISTINCT value) AS k, sum((gross - mean) ^ 2) AS t, sum((group_mean - mean) ^ 2) AS b
    FROM (SELECT DISTINCT factor FROM (VALUES ('studio'), ('releaseYear'), ('releaseMonth'), ('contentRating'), ('genres'), ('directors'), ('primaryName')) v(factor)) f
    LEFT JOIN present USING (factor) GROUP BY f.factor
)
SELECT factor, n AS n_rows, k AS n_groups, CASE WHEN t > 0 THEN b / t END AS share,
       CASE WHEN t > 0 AND n > k THEN 1 - (1 - b / t) * (n - 1) / (n - k) END AS adjusted_share
FROM sums
