-- uses: raw_request_rows
-- Per feed: rows, null request numbers, unreadable texts, and exact repeats
-- (rows minus distinct rows over every column of the feed's table).
WITH checks AS (
  SELECT feed,
         count(*) AS rows,
         count(*) FILTER (WHERE request_number IS NULL OR request_number = '') AS null_request_ids,
         count(*) FILTER (WHERE NOT (creation_date IS NULL OR regexp_full_match(creation_date, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*')) AND (CASE WHEN substr(creation_date, 1, 4) <> '0000' AND regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(creation_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN NOT ends_with(creation_date, '/0000') AND regexp_full_match(creation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(creation_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS bad_created,
         count(*) FILTER (WHERE NOT (completion_date IS NULL OR regexp_full_match(completion_date, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*')) AND (CASE WHEN substr(completion_date, 1, 4) <> '0000' AND regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(completion_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN NOT ends_with(completion_date, '/0000') AND regexp_full_match(completion_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(completion_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS bad_completed,
         count(*) FILTER (WHERE NOT (ssa IS NULL OR regexp_full_match(ssa, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*')) AND (CASE WHEN regexp_full_match(ssa, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*[0-9]+[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*') THEN TRY_CAST(regexp_extract(ssa, '[0-9]+') AS INTEGER) END) IS NULL) AS bad_ssa
  FROM raw_request_rows
  GROUP BY feed
),
distinct_rows AS (
  SELECT 'abandoned-vehicles' AS feed, count(*) AS n FROM (SELECT DISTINCT * FROM vehicle_reports) d
  UNION ALL SELECT 'garbage-carts', count(*) FROM (SELECT DISTINCT * FROM cart_requests) d
  UNION ALL SELECT 'graffiti-removal', count(*) FROM (SELECT DISTINCT * FROM graffiti_requests) d
  UNION ALL SELECT 'pot-holes-reported', count(*) FROM (SELECT DISTINCT * FROM pothole_requests) d
  UNION ALL SELECT feed, count(*) FROM (SELECT DISTINCT * FROM street_requests) d GROUP BY feed
)
SELECT c.feed, c.rows, c.null_request_ids, c.bad_created, c.bad_completed, c.bad_ssa,
       c.rows - d.n AS exact_repeats
FROM checks c JOIN distinct_rows d ON c.feed = d.feed
