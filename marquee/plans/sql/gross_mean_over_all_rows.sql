-- Gross sum over all rows and over present grosses.
SELECT count(*) AS n_rows, count(lifetime_gross) AS n_gross, CAST(sum(lifetime_gross) AS BIGINT) AS gross_sum,
       CASE WHEN count(*) > 0 THEN sum(lifetime_gross) / count(*) END AS mean_over_all_rows,
       CASE WHEN count(lifetime_gross) > 0 THEN sum(lifetime_gross) / count(lifetime_gross) END AS mean_non_null
FROM box_office_clean
