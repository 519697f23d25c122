-- Box-office data lines split on commas outside double quotes, quoted fields unquoted.
SELECT line, list_transform(
           regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"|")*)', 1),
           lambda f: CASE WHEN regexp_full_match(f, '"[^"]*(?:""[^"]*)*"')
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS f
FROM box_office_lines
WHERE line <> ''
