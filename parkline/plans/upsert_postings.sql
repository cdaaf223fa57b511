-- Corpus term counts with the newest readable version of each changed file folded in (merge).
WITH old AS (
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
), latest AS (
  SELECT path, arg_max(text, version) AS text FROM file_versions WHERE text IS NOT NULL GROUP BY path
), newdocs AS (
  SELECT -1 - ('0x' || substr(md5(CASE WHEN starts_with(path, '/corpus/reviews/')
                                       THEN substr(path, 17) ELSE path END), 1, 15))::BIGINT AS doc_id, text
  FROM latest
), neww AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS word FROM newdocs
), new AS (
  SELECT translate(regexp_replace(word, '[[:punct:]]', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
         doc_id, count(*)::BIGINT AS freq
  FROM neww GROUP BY ALL
)
SELECT term, doc_id, freq FROM old ANTI JOIN new USING (term, doc_id)
UNION ALL SELECT term, doc_id, freq FROM new
