-- uses: request_rows
SELECT request_id, count(*) AS occurrences, count(DISTINCT feed) AS feeds, count(DISTINCT status) AS statuses
FROM request_rows
WHERE request_id IS NOT NULL
GROUP BY request_id
HAVING count(*) >= 2
