-- Per user: rows, ratings, mean rating, distinct movies, first and last rating time.
SELECT userId, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT movieId) AS n_movies, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM lens_ratings GROUP BY userId
