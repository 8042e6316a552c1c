-- Raw request rows of the five feed tables: the used columns as written,
-- plus the feed and the place of each row.
SELECT 'abandoned-vehicles' AS feed, request_number, request_type, status,
       creation_date, completion_date, ssa, license_plate, street_address, ward, latitude, longitude
FROM vehicle_reports
UNION ALL
SELECT 'garbage-carts', request_number, request_type, status,
       creation_date, completion_date, ssa, CAST(NULL AS VARCHAR), street_address, ward, latitude, longitude
FROM cart_requests
UNION ALL
SELECT 'graffiti-removal', request_number, request_type, status,
       creation_date, completion_date, ssa, CAST(NULL AS VARCHAR), street_address, ward, latitude, longitude
FROM graffiti_requests
UNION ALL
SELECT 'pot-holes-reported', request_number, request_type, status,
       creation_date, completion_date, ssa, CAST(NULL AS VARCHAR), street_address, ward, latitude, longitude
FROM pothole_requests
UNION ALL
SELECT feed, request_number, request_type, status,
       creation_date, completion_date, ssa, license_plate, street_address, ward, latitude, longitude
FROM street_requests
