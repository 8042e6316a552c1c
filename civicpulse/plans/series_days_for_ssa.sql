-- uses: top_days_for_ssa
SELECT concat('SSA ', CAST(ssa AS VARCHAR)) AS series, strftime(created_date, '%d-%m-%Y') AS label,
       request_count AS value
FROM top_days_for_ssa
ORDER BY request_count DESC, created_date NULLS LAST
