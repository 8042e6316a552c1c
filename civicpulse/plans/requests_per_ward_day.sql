-- uses: located_rows
SELECT created_date, ward, count(request_id) AS request_count
FROM located_rows
WHERE ward IS NOT NULL
GROUP BY created_date, ward
ORDER BY request_count DESC, created_date NULLS LAST, ward
