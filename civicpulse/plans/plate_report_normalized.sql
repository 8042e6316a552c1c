-- uses: complaints_per_plate
SELECT upper(regexp_replace(license_plate, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS plate,
       CAST(sum(complaints) AS BIGINT) AS complaints
FROM complaints_per_plate
GROUP BY plate
HAVING plate <> ''
ORDER BY complaints DESC, plate
