-- uses: requests_per_type_day
SELECT created_date, request_type, total_requests,
       CAST(row_number() OVER (PARTITION BY created_date
                               ORDER BY total_requests DESC, request_type NULLS LAST) AS INTEGER) AS rank
FROM requests_per_type_day
WHERE created_date IS NOT NULL
