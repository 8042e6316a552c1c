-- uses: completed_per_day
SELECT * FROM completed_per_day
WHERE completed_date BETWEEN DATE '2018-10-20' AND DATE '2018-11-10'
ORDER BY completed_date DESC
