-- uses: request_rows
SELECT license_plate, count(*) AS complaints
FROM request_rows
WHERE feed = 'abandoned-vehicles' AND license_plate IS NOT NULL AND created_date < DATE '2015-01-01'
GROUP BY license_plate
