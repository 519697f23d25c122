-- Frequency codes of catalog categories; NULL gets the number of labels.
SELECT t.tconst, coalesce(k0.code, (SELECT count(DISTINCT titleType) FROM title_catalog))::DOUBLE AS titleType_idx, coalesce(k1.code, (SELECT count(DISTINCT category) FROM title_catalog))::DOUBLE AS category_idx, coalesce(k2.code, (SELECT count(DISTINCT genres) FROM title_catalog))::DOUBLE AS genres_idx, coalesce(k3.code, (SELECT count(DISTINCT directors) FROM title_catalog))::DOUBLE AS directors_idx
FROM title_catalog t
LEFT JOIN (SELECT titleType AS value, row_number() OVER (ORDER BY count(*) DESC, titleType ASC) - 1 AS code FROM title_catalog WHERE titleType IS NOT NULL GROUP BY titleType) k0 ON k0.value = t.titleType
LEFT JOIN (SELECT category AS value, row_number() OVER (ORDER BY count(*) DESC, category ASC) - 1 AS code FROM title_catalog WHERE category IS NOT NULL GROUP BY category) k1 ON k1.value = t.category
LEFT JOIN (SELECT genres AS value, row_number() OVER (ORDER BY count(*) DESC, genres ASC) - 1 AS code FROM title_catalog WHERE genres IS NOT NULL GROUP BY genres) k2 ON k2.value = t.genres
LEFT JOIN (SELECT directors AS value, row_number() OVER (ORDER BY count(*) DESC, directors ASC) - 1 AS code FROM title_catalog WHERE directors IS NOT NULL GROUP BY directors) k3 ON k3.value = t.directors
