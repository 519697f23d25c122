-- Each film's rivals: the others released at most seven days before or after it.
WITH dates AS (
    SELECT imdbId, min(TRY_CAST(releaseDate AS DATE)) AS release_date FROM movie_meta
    WHERE regexp_full_match(releaseDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY imdbId
), films AS (
    SELECT imdbId, release_date, lifetime_gross, list_filter(coalesce(string_split(genres, '|'), []), lambda g: g <> '(no genres listed)') AS labels
    FROM movies_final JOIN dates USING (imdbId) WHERE release_date IS NOT NULL
)
SELECT a.imdbId, a.release_date, a.lifetime_gross, count(b.imdbId) AS n_rivals, CAST(sum(b.lifetime_gross) AS BIGINT) AS rival_gross,
       count(*) FILTER (list_has_any(a.labels, b.labels)) AS n_genre_rivals
FROM films a LEFT JOIN films b ON b.imdbId <> a.imdbId AND abs(a.release_date - b.release_date) <= 7
GROUP BY a.imdbId, a.release_date, a.lifetime_gross
