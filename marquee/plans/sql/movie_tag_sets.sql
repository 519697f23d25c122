-- Sorted distinct non-null tags per movie.
SELECT movieId, list_sort(list(DISTINCT tag)) AS tags, CAST(count(DISTINCT tag) AS INTEGER) AS n_tags
FROM lens_tags WHERE tag IS NOT NULL GROUP BY movieId
