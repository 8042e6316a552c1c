-- uses: completed_per_day
SELECT * FROM completed_per_day
