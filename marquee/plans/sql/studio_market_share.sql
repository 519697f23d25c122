-- Each studio's share of a release year's gross, its rank, and its share in the year before.
WITH studios AS (
    SELECT release_year, studio, count(*) AS n_titles, CAST(sum(lifetime_gross) AS BIGINT) AS gross
    FROM chart_records
    WHERE studio IS NOT NULL AND lifetime_gross IS NOT NULL AND release_year IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, gross / nullif(sum(gross) OVER (PARTITION BY release_year), 0) AS share,
           rank() OVER (PARTITION BY release_year ORDER BY gross DESC) AS rank
    FROM studios
)
SELECT s.*, p.share AS previous_share
FROM shares s LEFT JOIN shares p ON p.studio = s.studio AND p.release_year = s.release_year - 1
