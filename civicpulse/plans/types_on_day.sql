-- uses: requests_per_type_day
SELECT * FROM requests_per_type_day
WHERE created_date = DATE '2018-11-01'
ORDER BY total_requests DESC, request_type NULLS LAST
