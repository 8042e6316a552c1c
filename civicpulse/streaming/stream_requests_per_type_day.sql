-- uses: requests_per_type_day
SELECT * FROM requests_per_type_day
