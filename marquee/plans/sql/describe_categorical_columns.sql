-- Count, distinct count, top value and its count of each catalog text column.
SELECT 'titleType' AS column_name, count(titleType) AS count, count(DISTINCT titleType) AS n_distinct, m.top, coalesce(m.freq, 0) AS freq
FROM title_catalog LEFT JOIN (SELECT titleType AS top, count(*) AS freq FROM title_catalog WHERE titleType IS NOT NULL
    GROUP BY titleType ORDER BY freq DESC, titleType ASC LIMIT 1) m ON true GROUP BY m.top, m.freq
UNION ALL
SELECT 'genres' AS column_name, count(genres) AS count, count(DISTINCT genres) AS n_distinct, m.top, coalesce(m.freq, 0) AS freq
FROM title_catalog LEFT JOIN (SELECT genres AS top, count(*) AS freq FROM title_catalog WHERE genres IS NOT NULL
    GROUP BY genres ORDER BY freq DESC, genres ASC LIMIT 1) m ON true GROUP BY m.top, m.freq
UNION ALL
SELECT 'directors' AS column_name, count(directors) AS count, count(DISTINCT directors) AS n_distinct, m.top, coalesce(m.freq, 0) AS freq
FROM title_catalog LEFT JOIN (SELECT directors AS top, count(*) AS freq FROM title_catalog WHERE directors IS NOT NULL
    GROUP BY directors ORDER BY freq DESC, directors ASC LIMIT 1) m ON true GROUP BY m.top, m.freq
UNION ALL
SELECT 'writers' AS column_name, count(writers) AS count, count(DISTINCT writers) AS n_distinct, m.top, coalesce(m.freq, 0) AS freq
FROM title_catalog LEFT JOIN (SELECT writers AS top, count(*) AS freq FROM title_catalog WHERE writers IS NOT NULL
    GROUP BY writers ORDER BY freq DESC, writers ASC LIMIT 1) m ON true GROUP BY m.top, m.freq
UNION ALL
SELECT 'category' AS column_name, count(category) AS count, count(DISTINCT category) AS n_distinct, m.top, coalesce(m.freq, 0) AS freq
FROM title_catalog LEFT JOIN (SELECT category AS top, count(*) AS freq FROM title_catalog WHERE category IS NOT NULL
    GROUP BY category ORDER BY freq DESC, category ASC LIMIT 1) m ON true GROUP BY m.top, m.freq
UNION ALL
SELECT 'primaryName' AS column_name, count(primaryName) AS count, count(DISTINCT primaryName) AS n_distinct, m.top, coalesce(m.freq, 0) AS freq
FROM title_catalog LEFT JOIN (SELECT primaryName AS top, count(*) AS freq FROM title_catalog WHERE primaryName IS NOT NULL
    GROUP BY primaryName ORDER BY freq DESC, primaryName ASC LIMIT 1) m ON true GROUP BY m.top, m.freq
