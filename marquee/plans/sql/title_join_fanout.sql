-- Per title text on both sides: box-office rows, catalog titles and pairs.
SELECT b.title, b.n_box_office, c.n_titles, b.n_box_office * c.n_titles AS n_pairs
FROM (SELECT title, count(*) AS n_box_office FROM box_office_clean WHERE title IS NOT NULL GROUP BY title) b
JOIN (SELECT primaryTitle AS title, count(*) AS n_titles FROM title_catalog GROUP BY primaryTitle) c ON c.title = b.title
