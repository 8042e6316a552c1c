-- uses: requests_per_type_day, completed_per_day, complaints_per_plate, requests_per_ssa_day
SELECT 'totalRequestsPerTypeAndDay' AS report,
       CAST(json_object('Creation Date', strftime(created_date, '%Y-%m-%d'),
                        'Type of Service Request', request_type,
                        'Total Requests', total_requests) AS VARCHAR) AS document
FROM requests_per_type_day
UNION ALL
SELECT 'completedRequestsPerDay',
       CAST(json_object('Completion Date', strftime(completed_date, '%Y-%m-%d'),
                        'Completed Requests Num', completed_requests) AS VARCHAR)
FROM completed_per_day
UNION ALL
SELECT 'licensePlates',
       CAST(json_object('License Plate', license_plate, 'Number of complaints', complaints) AS VARCHAR)
FROM complaints_per_plate
UNION ALL
SELECT 'top5Ssa',
       CAST(json_object('Creation Date', strftime(created_date, '%Y-%m-%d'), 'SSA', ssa,
                        'Service Request Count', request_count) AS VARCHAR)
FROM requests_per_ssa_day
