-- Rows beside distinct keys for each title-database export.
SELECT 'title_basics' AS table_name, 'tconst' AS key_column, count(*) AS n_rows, count(DISTINCT tconst) + max(CASE WHEN tconst IS NULL THEN 1 ELSE 0 END) AS n_distinct_keys, CAST(NULL AS BIGINT) AS n_lead_rows FROM title_basics
UNION ALL
SELECT 'title_ratings' AS table_name, 'tconst' AS key_column, count(*) AS n_rows, count(DISTINCT tconst) + max(CASE WHEN tconst IS NULL THEN 1 ELSE 0 END) AS n_distinct_keys, CAST(NULL AS BIGINT) AS n_lead_rows FROM title_ratings
UNION ALL
SELECT 'title_crew' AS table_name, 'tconst' AS key_column, count(*) AS n_rows, count(DISTINCT tconst) + max(CASE WHEN tconst IS NULL THEN 1 ELSE 0 END) AS n_distinct_keys, CAST(NULL AS BIGINT) AS n_lead_rows FROM title_crew
UNION ALL
SELECT 'title_principals' AS table_name, 'tconst' AS key_column, count(*) AS n_rows, count(DISTINCT tconst) + max(CASE WHEN tconst IS NULL THEN 1 ELSE 0 END) AS n_distinct_keys, count(*) FILTER (WHERE ordering = '1') AS n_lead_rows FROM title_principals
UNION ALL
SELECT 'name_basics' AS table_name, 'nconst' AS key_column, count(*) AS n_rows, count(DISTINCT nconst) + max(CASE WHEN nconst IS NULL THEN 1 ELSE 0 END) AS n_distinct_keys, CAST(NULL AS BIGINT) AS n_lead_rows FROM name_basics
