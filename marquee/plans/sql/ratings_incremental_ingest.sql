-- Distinct rating events with a rating.
SELECT DISTINCT userId, movieId, rating, timestamp FROM lens_ratings WHERE rating IS NOT NULL
