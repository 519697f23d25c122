-- Frequency codes of the 9 categorical analysis columns: count descending, then text ascending.
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1 AS code
FROM (
    SELECT column_name, value, count(*) AS n
    FROM (
        UNPIVOT (
            SELECT studio, directors, contentRating, genres, releaseYearText AS releaseYear,
                   releaseMonthText AS releaseMonth, mediaType, primaryName, category
            FROM feature_source
        ) ON studio, directors, contentRating, genres, releaseYear, releaseMonth, mediaType, primaryName, category
        INTO NAME column_name VALUE value
    )
    WHERE value IS NOT NULL
    GROUP BY column_name, value
)
