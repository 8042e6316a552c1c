-- uses: request_rows
-- The streamed table holds every request row exactly once.
SELECT * FROM request_rows
