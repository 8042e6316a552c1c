-- uses: request_rows
-- Per feed and day: requests opened, closed and open at the end of each day.
WITH intervals AS (
  SELECT feed, created_date,
         CASE WHEN completed_date IS NOT NULL THEN greatest(completed_date, created_date)
              WHEN starts_with(status, 'Compl') THEN created_date END AS closed_on
  FROM request_rows
  WHERE request_id IS NOT NULL AND created_date IS NOT NULL
),
changes AS (
  SELECT feed, day, sum(opened) AS opened, sum(closed) AS closed FROM (
    SELECT feed, created_date AS day, 1 AS opened, 0 AS closed FROM intervals
    UNION ALL
    SELECT feed, closed_on, 0, 1 FROM intervals WHERE closed_on IS NOT NULL
  ) c
  GROUP BY feed, day
),
spans AS (
  SELECT feed, day, lead(day) OVER (PARTITION BY feed ORDER BY day) AS next_day FROM changes
),
days AS (
  SELECT feed, CAST(unnest(generate_series(
    day, coalesce(next_day - 1, day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans
)
SELECT d.feed, d.day,
       CAST(coalesce(c.opened, 0) AS BIGINT) AS opened,
       CAST(coalesce(c.closed, 0) AS BIGINT) AS closed,
       CAST(sum(coalesce(c.opened, 0) - coalesce(c.closed, 0))
            OVER (PARTITION BY d.feed ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS open_requests
FROM days d LEFT JOIN changes c ON c.feed = d.feed AND c.day = d.day
