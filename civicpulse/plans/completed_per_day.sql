-- uses: request_rows
-- Completed requests per completion day, newest first.
SELECT completed_date, count(*) AS completed_requests
FROM request_rows
WHERE request_id IS NOT NULL AND starts_with(status, 'Compl')
GROUP BY completed_date
ORDER BY completed_date DESC NULLS LAST
