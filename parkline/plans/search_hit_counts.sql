-- Number of documents holding all distinct query tokens, for every logged request.
WITH tf AS (
WITH docs AS (
  SELECT -1 - ('0x' || substr(md5(CASE WHEN starts_with(path, '/corpus/reviews/')
                                       THEN substr(path, 17) ELSE path END), 1, 15))::BIGINT AS doc_id,
         text
  FROM corpus_files WHERE text IS NOT NULL
), words AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS word FROM docs
)
SELECT translate(regexp_replace(word, '[[:punct:]]', '', 'g'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
       doc_id, count(*)::BIGINT AS freq
FROM words GROUP BY ALL
), qt AS (
  SELECT DISTINCT request_id,
         translate(regexp_replace(w, '[[:punct:]]', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM (SELECT request_id, unnest(regexp_extract_all(query, '[^ \t\n\x0B\f\r]+')) AS w FROM request_log)
), n AS (SELECT request_id, count(*) AS k FROM qt GROUP BY 1),
m AS (SELECT qt.request_id, tf.doc_id, count(*) AS c FROM qt JOIN tf USING (term) GROUP BY ALL),
h AS (SELECT m.request_id, count(*) AS hits FROM m JOIN n USING (request_id) WHERE m.c = n.k GROUP BY 1)
SELECT r.request_id, coalesce(n.k, 0)::INTEGER AS tokens, coalesce(h.hits, 0)::BIGINT AS hits
FROM request_log r LEFT JOIN n USING (request_id) LEFT JOIN h USING (request_id)
