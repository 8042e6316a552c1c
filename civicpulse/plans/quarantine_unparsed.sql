-- uses: raw_request_rows
-- Raw day and SSA texts that are not blank yet parse to null.
SELECT feed, request_number, 'creation_date' AS field, creation_date AS raw_text
FROM raw_request_rows
WHERE NOT (creation_date IS NULL OR regexp_full_match(creation_date, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*')) AND (CASE WHEN substr(creation_date, 1, 4) <> '0000' AND regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(creation_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN NOT ends_with(creation_date, '/0000') AND regexp_full_match(creation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(creation_date, '%m/%d/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT feed, request_number, 'completion_date', completion_date
FROM raw_request_rows
WHERE NOT (completion_date IS NULL OR regexp_full_match(completion_date, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*')) AND (CASE WHEN substr(completion_date, 1, 4) <> '0000' AND regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(completion_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN NOT ends_with(completion_date, '/0000') AND regexp_full_match(completion_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(completion_date, '%m/%d/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT feed, request_number, 'ssa', ssa
FROM raw_request_rows
WHERE NOT (ssa IS NULL OR regexp_full_match(ssa, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*')) AND (CASE WHEN regexp_full_match(ssa, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*[0-9]+[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*') THEN TRY_CAST(regexp_extract(ssa, '[0-9]+') AS INTEGER) END) IS NULL
