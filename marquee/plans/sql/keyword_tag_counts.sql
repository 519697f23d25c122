-- Tag lines containing each keyword, ignoring case.
SELECT 'hackathon' AS keyword, count(*) FILTER (WHERE contains(lower(tag), 'hackathon')) AS n_lines FROM lens_tags
UNION ALL
SELECT 'dec' AS keyword, count(*) FILTER (WHERE contains(lower(tag), 'dec')) AS n_lines FROM lens_tags
UNION ALL
SELECT 'chicago' AS keyword, count(*) FILTER (WHERE contains(lower(tag), 'chicago')) AS n_lines FROM lens_tags
UNION ALL
SELECT 'java' AS keyword, count(*) FILTER (WHERE contains(lower(tag), 'java')) AS n_lines FROM lens_tags
UNION ALL
SELECT 'engineers' AS keyword, count(*) FILTER (WHERE contains(lower(tag), 'engineers')) AS n_lines FROM lens_tags
