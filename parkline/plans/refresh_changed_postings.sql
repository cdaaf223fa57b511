-- Term counts a polling pass adds or overwrites: newest readable versions of modified files
-- against the counts indexed before.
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
), modified AS (
  SELECT m.path FROM corpus_files m JOIN file_listing l ON m.path = l.path WHERE m.mtime <> l.mtime
), latest AS (
  SELECT path, arg_max(text, version) AS text FROM file_versions
  WHERE text IS NOT NULL AND path IN (SELECT path FROM modified) GROUP BY path
), newdocs AS (
  SELECT -1 - ('0x' || substr(md5(CASE WHEN starts_with(path, '/corpus/reviews/')
                                       THEN substr(path, 17) ELSE path END), 1, 15))::BIGINT AS doc_id, path, text
  FROM latest
), neww AS (
  SELECT doc_id, path, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS word FROM newdocs
), new AS (
  SELECT translate(regexp_replace(word, '[[:punct:]]', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
         doc_id, path, count(*)::BIGINT AS freq
  FROM neww GROUP BY ALL
)
SELECT n.term, n.doc_id, n.path, o.freq AS old_freq, n.freq AS new_freq
FROM new n LEFT JOIN old o ON o.term = n.term AND o.doc_id = n.doc_id
WHERE o.freq IS DISTINCT FROM n.freq
