-- uses: requests_per_ssa_day
SELECT created_date, ssa, request_count FROM requests_per_ssa_day
