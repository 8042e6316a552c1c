-- uses: complaints_per_plate
SELECT * FROM complaints_per_plate
WHERE complaints >= 5
ORDER BY complaints DESC, license_plate
