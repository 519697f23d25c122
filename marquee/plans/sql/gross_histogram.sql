-- Analysis-table gross in 150 bins of 3,000,000 over [0, 450,000,000]; 450,000,000 in the last bin.
SELECT CAST(g.bin AS INTEGER) AS bin, CAST(g.bin * 3000000 AS DOUBLE) AS lower, CAST((g.bin + 1) * 3000000 AS DOUBLE) AS upper, count(a.b) AS n
FROM range(150) g(bin)
LEFT JOIN (
    SELECT CASE WHEN lifetime_gross = 450000000 THEN 149 ELSE lifetime_gross // 3000000 END AS b
    FROM analysis_table WHERE lifetime_gross BETWEEN 0 AND 450000000
) a ON a.b = g.bin
GROUP BY g.bin
