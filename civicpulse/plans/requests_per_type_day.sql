-- uses: request_rows
-- Requests per creation day and type, largest first.
SELECT created_date, request_type, count(*) AS total_requests
FROM request_rows
WHERE request_id IS NOT NULL
GROUP BY created_date, request_type
ORDER BY total_requests DESC, created_date NULLS LAST, request_type NULLS LAST
