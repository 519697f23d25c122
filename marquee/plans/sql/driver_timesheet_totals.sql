SELECT d.*, t.weeks, t.total_hours, t.total_miles
FROM drivers_info d
LEFT JOIN (
    SELECT driverId, count(*) AS weeks, sum(hours_logged) AS total_hours, sum(miles_logged) AS total_miles
    FROM timesheet_drivers GROUP BY driverId
) t ON t.driverId = d.driverId
