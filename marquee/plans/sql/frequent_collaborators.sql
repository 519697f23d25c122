-- Pairs of people credited together on two or more catalog titles.
WITH people AS (
    SELECT DISTINCT tconst, nconst FROM title_principals
    WHERE nconst <> '\N' AND tconst IN (SELECT tconst FROM title_catalog)
), pairs AS (
    SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS n_titles, avg(TRY_CAST(trim(r.averageRating) AS DOUBLE)) AS avg_rating
    FROM people a JOIN people b ON a.tconst = b.tconst AND a.nconst < b.nconst
    LEFT JOIN title_ratings r ON r.tconst = a.tconst
    GROUP BY ALL HAVING count(*) > 1
)
SELECT person_a, person_b, nullif(x.primaryName, '\N') AS name_a, nullif(y.primaryName, '\N') AS name_b, n_titles, avg_rating
FROM pairs LEFT JOIN name_basics x ON x.nconst = person_a LEFT JOIN name_basics y ON y.nconst = person_b
