-- uses: located_rows
-- Request rows without their places.
SELECT feed, request_id, request_type, status, created_date, completed_date, ssa, license_plate
FROM located_rows
