-- Most frequent present value per catalog numeric and its count.
SELECT 'numVotes' AS column_name, m.mode, coalesce(m.n, 0) AS n FROM (SELECT 1) d LEFT JOIN (
    SELECT CAST(numVotes AS BIGINT) AS mode, count(*) AS n FROM title_catalog WHERE numVotes IS NOT NULL
    GROUP BY numVotes ORDER BY n DESC, numVotes ASC LIMIT 1) m ON true
UNION ALL
SELECT 'startYear' AS column_name, m.mode, coalesce(m.n, 0) AS n FROM (SELECT 1) d LEFT JOIN (
    SELECT CAST(startYear AS BIGINT) AS mode, count(*) AS n FROM title_catalog WHERE startYear IS NOT NULL
    GROUP BY startYear ORDER BY n DESC, startYear ASC LIMIT 1) m ON true
UNION ALL
SELECT 'runtimeMinutes' AS column_name, m.mode, coalesce(m.n, 0) AS n FROM (SELECT 1) d LEFT JOIN (
    SELECT CAST(runtimeMinutes AS BIGINT) AS mode, count(*) AS n FROM title_catalog WHERE runtimeMinutes IS NOT NULL
    GROUP BY runtimeMinutes ORDER BY n DESC, runtimeMinutes ASC LIMIT 1) m ON true
UNION ALL
SELECT 'averageRating' AS column_name, m.mode, coalesce(m.n, 0) AS n FROM (SELECT 1) d LEFT JOIN (
    SELECT CAST(averageRating AS BIGINT) AS mode, count(*) AS n FROM title_catalog WHERE averageRating IS NOT NULL
    GROUP BY averageRating ORDER BY n DESC, averageRating ASC LIMIT 1) m ON true
UNION ALL
SELECT 'isAdult' AS column_name, m.mode, coalesce(m.n, 0) AS n FROM (SELECT 1) d LEFT JOIN (
    SELECT CAST(isAdult AS BIGINT) AS mode, count(*) AS n FROM title_catalog WHERE isAdult IS NOT NULL
    GROUP BY isAdult ORDER BY n DESC, isAdult ASC LIMIT 1) m ON true
