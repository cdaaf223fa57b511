-- Term counts of the corpus files, as saved, together with those of the attractions.
WITH docs AS (
  SELECT -1 - ('0x' || substr(md5(CASE WHEN starts_with(path, '/corpus/reviews/')
                                       THEN substr(path, 17) ELSE path END), 1, 15))::BIGINT AS doc_id,
         text
  FROM corpus_files WHERE text IS NOT NULL
  UNION ALL SELECT id, name || ' ' || coalesce(description, '') FROM attractions
), words AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS word FROM docs
)
SELECT translate(regexp_replace(word, '[[:punct:]]', '', 'g'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
       doc_id, count(*)::BIGINT AS freq
FROM words GROUP BY ALL
