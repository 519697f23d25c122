-- Listing lines: total, short, good and long against 16 fields.
SELECT count(*) AS n_lines, count(*) FILTER (WHERE n_fields < 16) AS n_short,
       count(*) FILTER (WHERE n_fields = 16) AS n_good, count(*) FILTER (WHERE n_fields > 16) AS n_long
FROM listing_fields
