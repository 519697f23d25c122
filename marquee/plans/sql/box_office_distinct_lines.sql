-- Distinct box-office data lines with counts, plus a total row.
SELECT false AS is_total, line, count(*) AS n FROM box_office_lines
WHERE line <> '' AND string_split(line, ',')[1] <> 'Rank' GROUP BY line
UNION ALL
SELECT true, NULL, count(*) FROM box_office_lines WHERE line <> '' AND string_split(line, ',')[1] <> 'Rank'
