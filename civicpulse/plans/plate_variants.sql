-- uses: complaints_per_plate
SELECT plate_key, count(*) AS variants, CAST(sum(complaints) AS BIGINT) AS complaints
FROM (
  SELECT upper(regexp_replace(license_plate, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS plate_key,
         complaints
  FROM complaints_per_plate
) forms
WHERE plate_key <> ''
GROUP BY plate_key
HAVING count(*) >= 2
