-- Ratings given and their mean per movie.
SELECT movieId, count(rating) AS n_ratings, avg(rating) AS avg_rating FROM lens_ratings GROUP BY movieId
