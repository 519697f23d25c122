-- The ten movies that share the largest part of their users with each movie.
WITH current_ratings AS (
    SELECT userId, movieId, rating FROM lens_ratings
    QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC NULLS LAST) = 1
), likes AS (
    SELECT userId, movieId FROM current_ratings WHERE rating >= 4 AND NOT isnan(rating)
), users AS (
    SELECT movieId, count(*) AS n FROM likes GROUP BY movieId
), pairs AS (
    SELECT a.movieId, b.movieId AS similar_movie_id, count(*) AS n_common
    FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL
)
SELECT p.movieId, row_number() OVER (PARTITION BY p.movieId ORDER BY n_common / (x.n + y.n - n_common) DESC, similar_movie_id) AS rank,
       similar_movie_id, n_common, n_common / (x.n + y.n - n_common) AS similarity
FROM pairs p JOIN users x ON x.movieId = p.movieId JOIN users y ON y.movieId = similar_movie_id
QUALIFY rank <= 10
