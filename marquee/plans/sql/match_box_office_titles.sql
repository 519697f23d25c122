-- The catalog title of the same name and nearest year for each box-office record.
WITH candidates AS (
    SELECT b.*, c.tconst, abs(c.startYear - b.release_year) AS apart, c.numVotes
    FROM chart_records b LEFT JOIN title_catalog c
      ON lower(regexp_replace(trim(b.title), ' +', ' ', 'g')) = lower(regexp_replace(trim(c.primaryTitle), ' +', ' ', 'g'))
     AND abs(c.startYear - b.release_year) <= 1
    WHERE b.title IS NOT NULL
)
SELECT title, studio, lifetime_gross, release_year, count(tconst) AS n_candidates,
       first(tconst ORDER BY apart, numVotes DESC NULLS LAST, tconst) AS tconst
FROM candidates GROUP BY title, studio, lifetime_gross, release_year
