-- Complete final-table rows of the 20 studios with the highest mean gross.
SELECT k.* FROM (SELECT releaseYear, lifetime_gross, imdb_averageRating, studio FROM movies_final
      WHERE releaseYear IS NOT NULL AND lifetime_gross IS NOT NULL AND imdb_averageRating IS NOT NULL AND studio IS NOT NULL) k
WHERE k.studio IN (
    SELECT studio FROM (SELECT releaseYear, lifetime_gross, imdb_averageRating, studio FROM movies_final
      WHERE releaseYear IS NOT NULL AND lifetime_gross IS NOT NULL AND imdb_averageRating IS NOT NULL AND studio IS NOT NULL) s GROUP BY studio ORDER BY avg(lifetime_gross) DESC, studio ASC LIMIT 20
)
