-- For every film and person credited on it, the number, mean rating and mean gross of the person's films of earlier years.
WITH films AS (
    SELECT t.tconst, t.startYear, TRY_CAST(trim(r.averageRating) AS DOUBLE) AS rating, m.lifetime_gross AS gross
    FROM title_catalog t JOIN title_ratings r ON r.tconst = t.tconst LEFT JOIN movies_final m ON m.imdbId = t.tconst
    WHERE t.startYear IS NOT NULL
), people AS (
    SELECT DISTINCT tconst, nconst, startYear, rating, gross FROM films JOIN (SELECT tconst, nconst FROM title_principals WHERE nconst <> '\N') USING (tconst)
)
SELECT a.tconst, a.nconst, a.startYear, count(b.tconst) AS n_earlier, avg(b.rating) AS avg_earlier_rating, avg(b.gross) AS avg_earlier_gross
FROM people a LEFT JOIN people b ON b.nconst = a.nconst AND b.startYear < a.startYear
GROUP BY a.tconst, a.nconst, a.startYear
