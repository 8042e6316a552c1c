-- uses: requests_per_ssa_day
SELECT created_date, ssa, request_count, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT *, row_number() OVER (PARTITION BY created_date ORDER BY request_count DESC, ssa) AS rank
  FROM requests_per_ssa_day
  WHERE created_date IS NOT NULL
) ranked
WHERE rank <= 5
