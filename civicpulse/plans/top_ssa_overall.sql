-- uses: requests_per_ssa_day
SELECT * FROM requests_per_ssa_day
ORDER BY request_count DESC, created_date NULLS LAST, ssa
LIMIT 5
