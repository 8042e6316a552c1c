-- uses: request_rows
SELECT * FROM request_rows
