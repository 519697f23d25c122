-- Each distinct tag event once.
SELECT DISTINCT userId, movieId, tag, timestamp FROM lens_tags
