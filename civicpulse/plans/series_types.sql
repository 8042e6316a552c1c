-- uses: types_on_day
SELECT 'Type of Request' AS series, request_type AS label, total_requests AS value
FROM types_on_day
ORDER BY value, label NULLS LAST
