-- uses: requests_per_type_day, completed_per_day, complaints_per_plate, requests_per_ssa_day
SELECT 'totalRequestsPerTypeAndDay' AS report, count(*) AS row_count FROM requests_per_type_day
UNION ALL SELECT 'completedRequestsPerDay', count(*) FROM completed_per_day
UNION ALL SELECT 'licensePlates', count(*) FROM complaints_per_plate
UNION ALL SELECT 'top5Ssa', count(*) FROM requests_per_ssa_day
