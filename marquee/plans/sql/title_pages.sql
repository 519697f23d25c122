-- One record per catalog title with named directors, writers and credits in order.
WITH names AS (
    SELECT nconst, nullif(primaryName, '\N') AS name FROM name_basics
), listed AS (
    SELECT tconst, 'd' AS role, unnest(string_split(directors, ',')) AS nconst, generate_subscripts(string_split(directors, ','), 1) AS place FROM title_crew
    UNION ALL
    SELECT tconst, 'w', unnest(string_split(writers, ',')), generate_subscripts(string_split(writers, ','), 1) FROM title_crew
), crew AS (
    SELECT tconst, role, l.nconst, any_value(name) AS name, min(place) AS place
    FROM listed l LEFT JOIN names n ON n.nconst = l.nconst
    WHERE l.nconst NOT IN ('', '\N') GROUP BY tconst, role, l.nconst
), crews AS (
    SELECT tconst,
           list({'nconst': nconst, 'name': name} ORDER BY place) FILTER (role = 'd') AS directors,
           list({'nconst': nconst, 'name': name} ORDER BY place) FILTER (role = 'w') AS writers
    FROM crew GROUP BY tconst
), credits AS (
    SELECT p.tconst, list({
        'ordering': TRY_CAST(p.ordering AS INTEGER), 'nconst': nullif(p.nconst, '\N'), 'name': n.name, 'category': nullif(category, '\N'), 'job': nullif(job, '\N'),
        'characters': CASE WHEN json_valid(characters) THEN CASE WHEN json_type(characters) = 'ARRAY' AND len(list_filter(CAST(characters AS JSON[]), lambda x: json_type(x) <> 'VARCHAR')) = 0
                           THEN CAST(CAST(characters AS JSON) AS VARCHAR[]) END END
    } ORDER BY TRY_CAST(p.ordering AS INTEGER) NULLS LAST, nullif(p.nconst, '\N') NULLS LAST) AS credits
    FROM title_principals p LEFT JOIN names n ON n.nconst = p.nconst GROUP BY p.tconst
)
SELECT t.tconst, t.primaryTitle, t.startYear, TRY_CAST(trim(r.averageRating) AS DOUBLE) AS rating,
       coalesce(w.directors, []) AS directors, coalesce(w.writers, []) AS writers, coalesce(c.credits, []) AS credits
FROM title_catalog t LEFT JOIN title_ratings r ON r.tconst = t.tconst LEFT JOIN crews w ON w.tconst = t.tconst LEFT JOIN credits c ON c.tconst = t.tconst
