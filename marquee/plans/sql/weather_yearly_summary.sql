-- Per year: valid readings, min, max and mean temperature.
SELECT year, count(*) AS n_readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM weather_readings WHERE year IS NOT NULL AND temperature IS NOT NULL AND quality IS NOT NULL AND temperature <> 9999 AND quality IN (0, 1, 4, 5, 9) GROUP BY year
