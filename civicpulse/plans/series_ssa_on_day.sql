-- uses: top_ssa_on_day
SELECT strftime(created_date, '%d-%m-%Y') AS series, CAST(ssa AS VARCHAR) AS label, request_count AS value
FROM top_ssa_on_day
ORDER BY request_count DESC, ssa
