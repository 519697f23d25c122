-- The wide merge reduced to the 21 analysis columns, distinct rows.
SELECT DISTINCT title, studio, lifetime_gross, mediaType, imdb_ratingCount, imdb_bestRating, imdb_worstRating,
       imdb_averageRating, contentRating, smallLensRatingCount, smallLensRatingAvg, title_lowercase, genres,
       releaseYear, releaseMonth, primaryTitle, numVotes, directors, category, primaryName, runtimeMinutes
FROM movies_wide
