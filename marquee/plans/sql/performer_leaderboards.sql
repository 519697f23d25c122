-- Six top-10 lists of lead actors and actresses by film count, mean gross and mean rating.
SELECT 'actor_count' AS list_name, primaryName, value, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT primaryName, value, row_number() OVER (ORDER BY value DESC NULLS LAST, primaryName ASC NULLS LAST) AS rnk FROM (
        SELECT primaryName, count(*)::DOUBLE AS value FROM movies_final WHERE category = 'actor' GROUP BY primaryName))
WHERE rnk <= 10
UNION ALL
SELECT 'actor_gross' AS list_name, primaryName, value, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT primaryName, value, dense_rank() OVER (ORDER BY value DESC NULLS LAST) AS rnk FROM (
        SELECT primaryName, sum(lifetime_gross)::DOUBLE / count(lifetime_gross) AS value FROM movies_final WHERE category = 'actor' GROUP BY primaryName))
WHERE rnk <= 10
UNION ALL
SELECT 'actor_rating' AS list_name, primaryName, value, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT primaryName, value, rank() OVER (ORDER BY value DESC NULLS LAST) AS rnk FROM (
        SELECT primaryName, sum(round(imdb_averageRating * 100)::BIGINT)::DOUBLE / count(imdb_averageRating) / 100 AS value FROM movies_final WHERE category = 'actor' GROUP BY primaryName))
WHERE rnk <= 10
UNION ALL
SELECT 'actress_count' AS list_name, primaryName, value, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT primaryName, value, row_number() OVER (ORDER BY value DESC NULLS LAST, primaryName ASC NULLS LAST) AS rnk FROM (
        SELECT primaryName, count(*)::DOUBLE AS value FROM movies_final WHERE category = 'actress' GROUP BY primaryName))
WHERE rnk <= 10
UNION ALL
SELECT 'actress_gross' AS list_name, primaryName, value, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT primaryName, value, rank() OVER (ORDER BY value DESC NULLS LAST) AS rnk FROM (
        SELECT primaryName, sum(lifetime_gross)::DOUBLE / count(lifetime_gross) AS value FROM movies_final WHERE category = 'actress' GROUP BY primaryName))
WHERE rnk <= 10
UNION ALL
SELECT 'actress_rating' AS list_name, primaryName, value, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT primaryName, value, rank() OVER (ORDER BY value DESC NULLS LAST) AS rnk FROM (
        SELECT primaryName, sum(round(imdb_averageRating * 100)::BIGINT)::DOUBLE / count(imdb_averageRating) / 100 AS value FROM movies_final WHERE category = 'actress' GROUP BY primaryName))
WHERE rnk <= 10
