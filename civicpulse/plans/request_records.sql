-- uses: request_rows
-- One record per request over all its rows.
SELECT feed, request_id, min(request_type) AS request_type, min(created_date) AS first_created,
       max(completed_date) AS last_completed,
       bool_or(coalesce(starts_with(status, 'Compl'), false)) AS completed
FROM request_rows
WHERE request_id IS NOT NULL
GROUP BY feed, request_id
