-- uses: request_rows
-- Requests per creation day and SSA over the four SSA feeds; every group kept.
SELECT created_date, ssa, count(request_id) AS request_count
FROM request_rows
WHERE feed IN ('abandoned-vehicles', 'garbage-carts', 'graffiti-removal', 'pot-holes-reported')
  AND ssa IS NOT NULL
GROUP BY created_date, ssa
ORDER BY request_count DESC, created_date NULLS LAST, ssa
