-- The number of shared titles between each person and the one credited on most titles.
WITH RECURSIVE people AS (
    SELECT DISTINCT tconst, nconst FROM title_principals WHERE nconst <> '\N' AND tconst IN (SELECT tconst FROM title_catalog)
), counts AS (
    SELECT nconst, count(*) AS n_titles FROM people GROUP BY nconst
), links AS (
    SELECT DISTINCT a.nconst, b.nconst AS other FROM people a JOIN people b ON a.tconst = b.tconst
), reached(nconst, distance) USING KEY (nconst) AS (
    (SELECT nconst, 0 FROM counts ORDER BY n_titles DESC, nconst LIMIT 1)
    UNION
    (SELECT DISTINCT l.other, r.distance + 1 FROM reached r JOIN links l ON l.nconst = r.nconst
     WHERE l.other NOT IN (SELECT nconst FROM recurring.reached))
)
SELECT c.nconst, nullif(n.primaryName, '\N') AS primaryName, n_titles, distance
FROM counts c LEFT JOIN reached r ON r.nconst = c.nconst LEFT JOIN name_basics n ON n.nconst = c.nconst
