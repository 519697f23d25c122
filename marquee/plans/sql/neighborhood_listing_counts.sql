-- 16-field listing lines per (neighbourhood group, neighbourhood).
SELECT neighbourhood_group, neighbourhood, count(*) AS n_lines FROM listing_fields WHERE n_fields = 16 GROUP BY ALL
