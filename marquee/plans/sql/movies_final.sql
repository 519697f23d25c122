-- One row per imdbId: the largest gross (NULL lowest), then the smallest other values, NULLs last.
SELECT title, studio, lifetime_gross, imdbId, imdb_bestRating, imdb_worstRating, imdb_averageRating,
       contentRating, smallLensRatingCount, smallLensRatingAvg, genres, releaseYear, releaseMonth,
       numVotes, directors, category, primaryName, runtimeMinutes
FROM movies_wide
QUALIFY row_number() OVER (
    PARTITION BY imdbId
    ORDER BY lifetime_gross DESC NULLS LAST, title ASC NULLS LAST, studio ASC NULLS LAST,
             imdb_bestRating ASC NULLS LAST, imdb_worstRating ASC NULLS LAST, imdb_averageRating ASC NULLS LAST,
             contentRating ASC NULLS LAST, smallLensRatingCount ASC NULLS LAST, smallLensRatingAvg ASC NULLS LAST,
             genres ASC NULLS LAST, releaseYear ASC NULLS LAST, releaseMonth ASC NULLS LAST, numVotes ASC NULLS LAST,
             directors ASC NULLS LAST, category ASC NULLS LAST, primaryName ASC NULLS LAST, runtimeMinutes ASC NULLS LAST
) = 1
