-- uses: request_rows
-- Abandoned-vehicle complaints per exact plate text, largest first.
SELECT license_plate, count(*) AS complaints
FROM request_rows
WHERE feed = 'abandoned-vehicles' AND license_plate IS NOT NULL
GROUP BY license_plate
ORDER BY complaints DESC, license_plate
