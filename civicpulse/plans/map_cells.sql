-- uses: located_rows
-- Requests per cell of a map grid at three sizes, in millionths of a degree.
WITH placed AS (
  SELECT feed, CAST(round(round(latitude, 6) * 1000000) AS INTEGER) AS lat, CAST(round(round(longitude, 6) * 1000000) AS INTEGER) AS lon
  FROM located_rows
  WHERE request_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
),
sizes AS (SELECT unnest([100000, 10000, 1000]) AS cell_size)
SELECT cell_size,
       CAST(floor(lat / cell_size) * cell_size AS INTEGER) AS south,
       CAST(floor(lon / cell_size) * cell_size AS INTEGER) AS west,
       feed, count(*) AS requests
FROM placed, sizes
GROUP BY ALL
