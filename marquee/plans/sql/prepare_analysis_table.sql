-- The analysis table.
SELECT * FROM analysis_table
