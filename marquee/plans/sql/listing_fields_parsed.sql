-- Each listing line with its field count and neighbourhood fields.
SELECT line, CAST(n_fields AS INTEGER) AS n_fields, neighbourhood_group, neighbourhood FROM listing_fields
