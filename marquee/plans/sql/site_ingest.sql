-- Site movie records with rating count and mean, title, genres and tag count.
SELECT m.*, r.smallLensRatingCount, r.smallLensRatingAvg, l.title, l.genres, t.smallLensTagCount
FROM movie_meta m
LEFT JOIN (
    SELECT movieId, count(rating) AS smallLensRatingCount, avg(rating) AS smallLensRatingAvg
    FROM lens_ratings GROUP BY movieId
) r ON r.movieId = m.movieId
LEFT JOIN lens_movies l ON l.movieId = m.movieId
LEFT JOIN (
    SELECT movieId, count(tag) AS smallLensTagCount FROM lens_tags GROUP BY movieId
) t ON t.movieId = m.movieId
