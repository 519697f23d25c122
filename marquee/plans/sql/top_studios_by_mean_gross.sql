-- The 20 studios with the highest mean gross, their mean, movie count and position.
SELECT studio, avg_lifetime_gross, n_movies, CAST(position AS INTEGER) AS position FROM (
    SELECT studio, avg(lifetime_gross) AS avg_lifetime_gross, count(*) AS n_movies,
           row_number() OVER (ORDER BY avg(lifetime_gross) DESC, studio ASC) AS position
    FROM (SELECT releaseYear, lifetime_gross, imdb_averageRating, studio FROM movies_final
      WHERE releaseYear IS NOT NULL AND lifetime_gross IS NOT NULL AND imdb_averageRating IS NOT NULL AND studio IS NOT NULL) s GROUP BY studio
) WHERE position <= 20
