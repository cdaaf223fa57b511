-- Term counts of every attraction's name and description, keyed by attraction id.
WITH words AS (
  SELECT id AS doc_id, unnest(regexp_extract_all(name || ' ' || coalesce(description, ''), '[^ \t\n\x0B\f\r]+')) AS word
  FROM attractions
)
SELECT translate(regexp_replace(word, '[[:punct:]]', '', 'g'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
       doc_id, count(*)::BIGINT AS freq
FROM words GROUP BY ALL
