-- uses: complaints_per_plate
SELECT * FROM complaints_per_plate
