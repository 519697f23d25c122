-- Per movie and UTC day of the rating time: rows, ratings and mean rating.
SELECT movieId, CAST(to_timestamp(0) + to_days(CAST(floor(timestamp / 86400) AS INTEGER)) AS DATE) AS day,
       count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM lens_ratings GROUP BY ALL
