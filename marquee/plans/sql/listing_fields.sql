-- Listing lines split on every comma with trailing empty fields dropped.
SELECT line,
    CASE WHEN line = '' THEN 1
         WHEN regexp_replace(line, ',+$', '') = '' THEN 0
         ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS n_fields,
    CASE WHEN regexp_replace(line, ',+$', '') <> '' THEN string_split(regexp_replace(line, ',+$', ''), ',')[5] END AS neighbourhood_group,
    CASE WHEN regexp_replace(line, ',+$', '') <> '' THEN string_split(regexp_replace(line, ',+$', ''), ',')[6] END AS neighbourhood
FROM listing_lines
