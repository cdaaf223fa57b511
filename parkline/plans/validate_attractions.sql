-- First failing rule of each attraction create or edit form.
SELECT request_id,
  CASE WHEN name IS NULL OR regexp_full_match(name, '[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]*') THEN 'Name is required.'
       WHEN NOT coalesce(regexp_full_match(max_seats, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*'), false)
         OR TRY_CAST(regexp_extract(max_seats, '[+-]?[0-9]+') AS INTEGER) IS NULL
         OR TRY_CAST(regexp_extract(max_seats, '[+-]?[0-9]+') AS INTEGER) < 1
       THEN 'Max seats must be a positive integer.' END AS error
FROM attraction_forms WHERE action IN ('create', 'edit')
