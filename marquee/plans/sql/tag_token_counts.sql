-- Lines containing each whole lower-cased token, plus the vocabulary words at zero.
SELECT token, CAST(sum(w) AS BIGINT) AS n_lines FROM (
    SELECT unnest(list_distinct(list_filter(regexp_split_to_array(lower(tag), '[-\s,:]'), lambda t: t <> ''))) AS token, 1 AS w
    FROM lens_tags WHERE tag IS NOT NULL
    UNION ALL
    SELECT v, 0 FROM (VALUES ('hackathon'), ('dec'), ('chicago'), ('java'), ('engineers')) t(v)
) GROUP BY token
