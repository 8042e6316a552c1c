-- uses: top_ssa_overall
SELECT strftime(created_date, '%d-%m-%Y') AS series, CAST(ssa AS VARCHAR) AS label, request_count AS value
FROM top_ssa_overall
ORDER BY request_count DESC, created_date NULLS LAST, ssa
