-- Distinct (title, studio, gross) of complete box-office records.
SELECT DISTINCT
    NULLIF(f[2], '') AS title,
    NULLIF(f[3], '') AS studio,
    CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS lifetime_gross
FROM box_office_fields
WHERE f[1] IS DISTINCT FROM 'Rank'
  AND len(list_filter(f[4:], lambda x: x <> '')) > 0
