-- uses: located_rows
-- Requests of a feed at one address, apart by no more than 7 days from one to the next.
WITH known AS (
  SELECT feed, created_date,
         upper(regexp_replace(regexp_replace(street_address, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+', ' ', 'g'),
                              '^ | $', '', 'g')) AS address
  FROM located_rows
  WHERE request_id IS NOT NULL AND created_date IS NOT NULL
),
marked AS (
  SELECT *, coalesce(created_date - lag(created_date) OVER by_day > 7, true) AS starts
  FROM known WHERE address <> ''
  WINDOW by_day AS (PARTITION BY feed, address ORDER BY created_date)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER))
            OVER (PARTITION BY feed, address ORDER BY created_date ROWS UNBOUNDED PRECEDING) AS incident
  FROM marked
)
SELECT feed, address, min(created_date) AS first_day, max(created_date) AS last_day, count(*) AS requests
FROM numbered
GROUP BY feed, address, incident
