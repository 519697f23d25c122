-- Per pipe-separated genre label of the final table: movies, mean gross and mean rating.
SELECT genre, count(*) AS n_movies, avg(lifetime_gross) AS avg_lifetime_gross, avg(imdb_averageRating) AS avg_imdb_rating
FROM (SELECT unnest(list_distinct(string_split(genres, '|'))) AS genre, lifetime_gross, imdb_averageRating
      FROM movies_final WHERE genres IS NOT NULL)
GROUP BY genre
