-- uses: requests_per_ssa_day
SELECT * FROM requests_per_ssa_day
