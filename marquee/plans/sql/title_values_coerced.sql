-- Values of the title export, as numbers in columns that hold nothing else and as text elsewhere.
WITH cells AS (
    UNPIVOT (SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres FROM title_basics)
    ON COLUMNS(* EXCLUDE tconst) INTO NAME column_name VALUE value
), marked AS (
    SELECT tconst, column_name, nullif(value, '\N') AS value,
           bool_and(value = '\N' OR regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) OVER (PARTITION BY column_name) AS is_numeric
    FROM cells
)
SELECT tconst, column_name, CASE WHEN is_numeric THEN TRY_CAST(trim(value) AS DOUBLE) END AS number_value,
       CASE WHEN NOT is_numeric THEN value END AS text_value
FROM marked
