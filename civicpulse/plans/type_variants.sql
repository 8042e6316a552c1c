-- uses: request_rows
SELECT type_key, count(*) AS variants, CAST(sum(requests) AS BIGINT) AS requests
FROM (
  SELECT upper(regexp_replace(regexp_replace(request_type, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+', ' ', 'g'),
                              '^ | $', '', 'g')) AS type_key,
         count(*) AS requests
  FROM request_rows
  WHERE request_type IS NOT NULL
  GROUP BY request_type
) forms
WHERE type_key <> ''
GROUP BY type_key
HAVING count(*) >= 2
