-- Most frequent value per catalog numeric, NULL counting and losing ties.
SELECT * FROM (SELECT 'numVotes' AS column_name, CAST(numVotes AS BIGINT) AS mode, numVotes IS NULL AS mode_is_null, count(*) AS n
    FROM title_catalog GROUP BY numVotes ORDER BY n DESC, (numVotes IS NULL) ASC, numVotes ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'startYear' AS column_name, CAST(startYear AS BIGINT) AS mode, startYear IS NULL AS mode_is_null, count(*) AS n
    FROM title_catalog GROUP BY startYear ORDER BY n DESC, (startYear IS NULL) ASC, startYear ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'runtimeMinutes' AS column_name, CAST(runtimeMinutes AS BIGINT) AS mode, runtimeMinutes IS NULL AS mode_is_null, count(*) AS n
    FROM title_catalog GROUP BY runtimeMinutes ORDER BY n DESC, (runtimeMinutes IS NULL) ASC, runtimeMinutes ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'averageRating' AS column_name, CAST(averageRating AS BIGINT) AS mode, averageRating IS NULL AS mode_is_null, count(*) AS n
    FROM title_catalog GROUP BY averageRating ORDER BY n DESC, (averageRating IS NULL) ASC, averageRating ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'isAdult' AS column_name, CAST(isAdult AS BIGINT) AS mode, isAdult IS NULL AS mode_is_null, count(*) AS n
    FROM title_catalog GROUP BY isAdult ORDER BY n DESC, (isAdult IS NULL) ASC, isAdult ASC LIMIT 1)
