-- One posting list per term, sorted by document id.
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
)
SELECT term, list({'doc_id': doc_id, 'freq': freq} ORDER BY doc_id) AS postings,
       count(*)::BIGINT AS doc_count
FROM tf GROUP BY term
