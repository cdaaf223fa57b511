-- One row per word occurrence with its 1-based position in the file.
WITH docs AS (
  SELECT -1 - ('0x' || substr(md5(CASE WHEN starts_with(path, '/corpus/reviews/')
                                       THEN substr(path, 17) ELSE path END), 1, 15))::BIGINT AS doc_id,
         regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS ws
  FROM corpus_files WHERE text IS NOT NULL
), words AS (
  SELECT doc_id, unnest(range(1, len(ws) + 1)) AS pos, unnest(ws) AS word FROM docs
)
SELECT doc_id, pos::INTEGER AS pos,
       translate(regexp_replace(word, '[[:punct:]]', '', 'g'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
FROM words
