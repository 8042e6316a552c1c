-- uses: requests_per_ssa_day
SELECT ssa, created_date, request_count, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT *, row_number() OVER (PARTITION BY ssa ORDER BY request_count DESC, created_date NULLS LAST) AS rank
  FROM requests_per_ssa_day
) ranked
WHERE rank <= 5
