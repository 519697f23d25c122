-- Lower-cased token lists of writers, directors and the lead name.
SELECT tconst,
       list_filter(string_split(lower(coalesce(writers, '')), ','), lambda t: t <> '') AS writers_tokens,
       list_filter(string_split(lower(coalesce(directors, '')), ','), lambda t: t <> '') AS directors_tokens,
       list_filter(regexp_split_to_array(lower(coalesce(primaryName, '')), '\s+'), lambda t: t <> '') AS name_tokens
FROM title_catalog
