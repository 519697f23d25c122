-- The encoded feature table.
SELECT * FROM feature_table
