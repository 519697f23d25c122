-- The cleaned site catalog: lower-cased text, commas to spaces, rounded means, typed ids, year and month.
SELECT
    movieId,
    imdbId,
    CASE WHEN NOT isnan(tmdbId) THEN TRY_CAST(trunc(tmdbId) AS INTEGER) END AS tmdbId,
    lower(mediaType) AS mediaType,
    imdb_ratingCount,
    imdb_bestRating,
    imdb_worstRating,
    round(CAST(CAST(imdb_averageRating AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS imdb_averageRating,
    lower(contentRating) AS contentRating,
    smallLensRatingCount,
    round(CAST(CAST(smallLensRatingAvg AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS smallLensRatingAvg,
    replace(lower(title), ',', ' ') AS title,
    lower(genres) AS genres,
    smallLensTagCount,
    CASE WHEN regexp_full_match(string_split(releaseDate, '-')[1], '[0-9]+')
         THEN TRY_CAST(string_split(releaseDate, '-')[1] AS INTEGER) END AS releaseYear,
    CASE WHEN regexp_full_match(string_split(releaseDate, '-')[2], '[0-9]+')
         THEN TRY_CAST(string_split(releaseDate, '-')[2] AS INTEGER) END AS releaseMonth
FROM site_ingest
