-- Each box-office data line split into typed fields.
SELECT line, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS chart_rank,
       NULLIF(f[2], '') AS title, NULLIF(f[3], '') AS studio,
       CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS lifetime_gross,
       CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS release_year
FROM box_office_fields WHERE f[1] IS DISTINCT FROM 'Rank'
