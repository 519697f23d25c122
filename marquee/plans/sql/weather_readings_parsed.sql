-- Each weather line with parsed fields and a validity flag.
SELECT line, year, temperature, quality, coalesce(year IS NOT NULL AND temperature IS NOT NULL AND quality IS NOT NULL AND temperature <> 9999 AND quality IN (0, 1, 4, 5, 9), false) AS is_valid FROM weather_readings
