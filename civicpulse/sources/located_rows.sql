-- uses: raw_request_rows
-- Request rows of the five feed tables with their places, as DuckDB SQL: texts as written with
-- empty text made null, days and SSA codes parsed by the loader's rules.
SELECT
  feed,
  NULLIF(request_number, '') AS request_id,
  NULLIF(request_type, '') AS request_type,
  NULLIF(status, '') AS status,
  CASE
    WHEN substr(creation_date, 1, 4) <> '0000' AND regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?')
      THEN CAST(try_strptime(substr(creation_date, 1, 10), '%Y-%m-%d') AS DATE)
    WHEN NOT ends_with(creation_date, '/0000') AND regexp_full_match(creation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN CAST(try_strptime(creation_date, '%m/%d/%Y') AS DATE)
  END AS created_date,
  CASE
    WHEN substr(completion_date, 1, 4) <> '0000' AND regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?')
      THEN CAST(try_strptime(substr(completion_date, 1, 10), '%Y-%m-%d') AS DATE)
    WHEN NOT ends_with(completion_date, '/0000') AND regexp_full_match(completion_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN CAST(try_strptime(completion_date, '%m/%d/%Y') AS DATE)
  END AS completed_date,
  CASE
    WHEN regexp_full_match(ssa, '[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*[0-9]+[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]*')
      THEN TRY_CAST(regexp_extract(ssa, '[0-9]+') AS INTEGER)
  END AS ssa,
  NULLIF(license_plate, '') AS license_plate,
  street_address, ward, latitude, longitude
FROM raw_request_rows
