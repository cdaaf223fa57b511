-- First page of attractions whose document holds the token 'the'.
WITH docs AS (
  SELECT id, unnest(regexp_extract_all(name || ' ' || coalesce(description, ''), '[^ \t\n\x0B\f\r]+')) AS word
  FROM attractions
), hits AS (
  SELECT DISTINCT id FROM docs
  WHERE translate(regexp_replace(word, '[[:punct:]]', '', 'g'),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'the'
)
SELECT rn::INTEGER AS pos, id, name, description, availability, max_seats FROM (
  SELECT a.*, row_number() OVER (ORDER BY a.id) AS rn FROM attractions a WHERE a.id IN (SELECT id FROM hits))
WHERE rn <= 6
