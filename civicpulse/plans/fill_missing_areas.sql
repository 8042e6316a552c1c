-- uses: located_rows
-- Missing areas and wards filled with the most frequent value of the same address.
WITH placed AS (
  SELECT feed, request_id, created_date, ssa, ward,
         nullif(upper(regexp_replace(regexp_replace(street_address, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+', ' ', 'g'),
                                     '^ | $', '', 'g')), '') AS address
  FROM located_rows
),
usual_ssa AS (
  SELECT address, ssa AS usual FROM placed WHERE ssa IS NOT NULL AND address IS NOT NULL GROUP BY address, ssa
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, ssa) = 1
),
usual_ward AS (
  SELECT address, ward AS usual FROM placed WHERE ward IS NOT NULL AND address IS NOT NULL GROUP BY address, ward
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, ward) = 1
)
SELECT feed, request_id, created_date, p.address, coalesce(p.ssa, s.usual) AS ssa, coalesce(p.ward, w.usual) AS ward,
       p.ssa IS NULL AND s.usual IS NOT NULL AS ssa_filled, p.ward IS NULL AND w.usual IS NOT NULL AS ward_filled
FROM placed p LEFT JOIN usual_ssa s ON s.address = p.address LEFT JOIN usual_ward w ON w.address = p.address
