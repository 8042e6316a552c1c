-- uses: completed_default_range
SELECT CAST(date_diff('day', DATE '1970-01-01', completed_date) AS BIGINT) * 86400000 AS epoch_ms,
       completed_requests AS value
FROM completed_default_range
WHERE completed_date BETWEEN CAST((SELECT max(completed_date) FROM completed_default_range) - INTERVAL 3 MONTH AS DATE)
                         AND (SELECT max(completed_date) FROM completed_default_range)
ORDER BY epoch_ms
