-- uses: requests_per_ssa_day
SELECT * FROM requests_per_ssa_day
WHERE ssa = 33
ORDER BY request_count DESC, created_date NULLS LAST
LIMIT 5
