-- Every matching (box office, site movie, catalog title) combination with all columns.
SELECT
    b.title, b.studio, b.lifetime_gross,
    s.movieId, s.imdbId, s.tmdbId, s.mediaType, s.imdb_ratingCount, s.imdb_bestRating, s.imdb_worstRating,
    s.imdb_averageRating, s.contentRating, s.smallLensRatingCount, s.smallLensRatingAvg,
    s.title AS title_lowercase, s.genres, s.smallLensTagCount, s.releaseYear, s.releaseMonth,
    c.nconst, c.tconst, c.titleType, c.primaryTitle, c.originalTitle, c.numVotes, c.directors, c.writers,
    c.category, c.primaryName, c.startYear, c.runtimeMinutes, c.averageRating, c.isAdult
FROM site_catalog s
JOIN title_catalog c ON s.imdbId = c.tconst
JOIN box_office_clean b ON b.title = c.primaryTitle
