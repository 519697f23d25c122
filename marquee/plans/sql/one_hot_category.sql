-- One-hot slot of the lead category (NULL as 'unknown'); the least frequent label sets no slot.
SELECT f.tconst, f.category, CAST((SELECT count(DISTINCT coalesce(category, 'unknown')) FROM title_catalog) - 1 AS INTEGER) AS n_slots,
       CASE WHEN c.code < (SELECT count(DISTINCT coalesce(category, 'unknown')) FROM title_catalog) - 1 THEN CAST(c.code AS INTEGER) END AS active_slot
FROM (SELECT tconst, coalesce(category, 'unknown') AS category FROM title_catalog) f
JOIN (SELECT coalesce(category, 'unknown') AS category, row_number() OVER (ORDER BY count(*) DESC, coalesce(category, 'unknown') ASC) - 1 AS code
      FROM title_catalog GROUP BY 1) c ON c.category = f.category
