-- uses: requests_per_ssa_day
SELECT * FROM requests_per_ssa_day
WHERE created_date = DATE '2018-11-01'
ORDER BY request_count DESC, ssa
LIMIT 5
