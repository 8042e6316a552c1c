-- uses: completed_per_day
SELECT * FROM completed_per_day
WHERE completed_date BETWEEN DATE '2011-01-01' AND DATE '2018-11-06'
ORDER BY completed_date DESC
