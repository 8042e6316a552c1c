-- uses: plates_min_complaints
SELECT 'License Plate' AS series, license_plate AS label, complaints AS value
FROM plates_min_complaints
ORDER BY value, label
