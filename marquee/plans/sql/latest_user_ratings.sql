-- Each user's current rating per movie: latest event, ties to the higher rating (NULL lowest).
SELECT userId, movieId, rating, timestamp, n_events FROM (
    SELECT userId, movieId, rating, timestamp, count(*) OVER (PARTITION BY userId, movieId) AS n_events,
           row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC NULLS LAST) AS rn
    FROM lens_ratings)
WHERE rn = 1
