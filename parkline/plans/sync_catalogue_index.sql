-- Postings that differ between the index of the old attractions and that of the new ones.
WITH forms AS (
  SELECT *,
  CASE WHEN name IS NULL OR regexp_full_match(name, '[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]*') THEN 'Name is required.'
       WHEN NOT coalesce(regexp_full_match(max_seats, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*'), false)
         OR TRY_CAST(regexp_extract(max_seats, '[+-]?[0-9]+') AS INTEGER) IS NULL
         OR TRY_CAST(regexp_extract(max_seats, '[+-]?[0-9]+') AS INTEGER) < 1
       THEN 'Max seats must be a positive integer.' END IS NULL
    AND length(name) <= 100 AND coalesce(length(description), 0) <= 255 AS valid
  FROM attraction_forms
), edits AS (
  SELECT attraction_id AS id, arg_max({'name': name, 'description': description}, (ts, request_id)) AS e
  FROM forms WHERE action = 'edit' AND valid GROUP BY 1
), gone AS (
  SELECT attraction_id AS id FROM attraction_forms
  WHERE action = 'delete' AND attraction_id NOT IN (SELECT attraction_id FROM sessions WHERE attraction_id IS NOT NULL)
), old_docs AS (
  SELECT 'existing' AS kind, id, name || ' ' || coalesce(description, '') AS text FROM attractions
), new_docs AS (
  SELECT 'existing' AS kind, a.id, CASE WHEN e.id IS NULL THEN a.name || ' ' || coalesce(a.description, '')
                                        ELSE e.e.name || ' ' || coalesce(e.e.description, '') END AS text
  FROM attractions a LEFT JOIN edits e ON e.id = a.id WHERE a.id NOT IN (SELECT id FROM gone WHERE id IS NOT NULL)
  UNION ALL SELECT 'created', request_id, name || ' ' || coalesce(description, '') FROM forms WHERE action = 'create' AND valid
), old_terms AS (
  SELECT kind, id, translate(regexp_replace(w, '[[:punct:]]', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*)::BIGINT AS n
  FROM (SELECT kind, id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS w FROM old_docs) GROUP BY ALL
), new_terms AS (
  SELECT kind, id, translate(regexp_replace(w, '[[:punct:]]', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*)::BIGINT AS n
  FROM (SELECT kind, id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS w FROM new_docs) GROUP BY ALL
)
SELECT kind, id, term, o.n AS old_freq, w.n AS new_freq
FROM old_terms o FULL JOIN new_terms w USING (kind, id, term) WHERE o.n IS DISTINCT FROM w.n
