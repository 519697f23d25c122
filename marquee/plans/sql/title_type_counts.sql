-- Frequency of title types, the missing type as its own group.
SELECT NULLIF(titleType, '\N') AS titleType, count(*) AS n_titles FROM title_basics GROUP BY 1
