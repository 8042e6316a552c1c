-- uses: complaints_per_plate
SELECT * FROM complaints_per_plate
WHERE license_plate = 'ZX4481K'
