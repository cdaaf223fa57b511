-- Attractions the public search lists for every logged query: all of them for a blank query,
-- else those holding every distinct query token.
WITH words AS (
  SELECT id, unnest(regexp_extract_all(name || ' ' || coalesce(description, ''), '[^ \t\n\x0B\f\r]+')) AS word
  FROM attractions
), tf AS (
  SELECT DISTINCT id, translate(regexp_replace(word, '[[:punct:]]', '', 'g'),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM words
), qt AS (
  SELECT DISTINCT request_id,
         translate(regexp_replace(w, '[[:punct:]]', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM (SELECT request_id, unnest(regexp_extract_all(query, '[^ \t\n\x0B\f\r]+')) AS w FROM request_log)
), n AS (SELECT request_id, count(*) AS k FROM qt GROUP BY 1),
m AS (SELECT qt.request_id, tf.id, count(*) AS c FROM qt JOIN tf USING (term) GROUP BY ALL),
h AS (SELECT m.request_id, count(*) AS hits FROM m JOIN n USING (request_id) WHERE m.c = n.k GROUP BY 1)
SELECT r.request_id,
       CASE WHEN r.query IS NULL OR regexp_full_match(r.query, '[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]*')
            THEN (SELECT count(*) FROM attractions) ELSE coalesce(h.hits, 0) END::BIGINT AS attractions
FROM request_log r LEFT JOIN h USING (request_id)
