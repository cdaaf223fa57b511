-- The 20 most requested query forms: distinct normalized tokens, sorted and space-joined.
WITH t AS (
  SELECT request_id,
         translate(regexp_replace(w, '[[:punct:]]', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
  FROM (SELECT request_id, unnest(regexp_extract_all(query, '[^ \t\n\x0B\f\r]+')) AS w FROM request_log)
), f AS (
  SELECT request_id, array_to_string(list_sort(list_distinct(list(token))), ' ') AS query_form
  FROM t GROUP BY request_id
), c AS (SELECT query_form, count(*)::BIGINT AS requests FROM f GROUP BY 1)
SELECT rank::INTEGER AS rank, query_form, requests FROM (
  SELECT *, row_number() OVER (ORDER BY requests DESC, query_form COLLATE "binary") AS rank FROM c)
WHERE rank <= 20
