-- A comma separates fields when the quotes before it are even in number.
WITH fields AS (
    SELECT list_transform(
               regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
               lambda x: CASE WHEN length(x) > 1 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM (SELECT DISTINCT line FROM listing_lines)
)
SELECT nullif(f[5], '') AS neighbourhood_group, nullif(f[6], '') AS neighbourhood, nullif(f[9], '') AS room_type,
       count(*) AS n_listings, avg(CAST(f[10] AS BIGINT)) AS avg_price,
       quantile_disc(CAST(f[10] AS BIGINT), 0.5) AS median_price
FROM fields
WHERE len(f) = 16 AND f[1] <> 'id' AND regexp_full_match(f[10], '[0-9]+')
GROUP BY 1, 2, 3
