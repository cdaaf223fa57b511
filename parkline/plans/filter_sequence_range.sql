-- Files whose name starts with a number in [4000, 4250), the first 250 per folder by path.
WITH f AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)[^_]*_', 1) AS digits
  FROM corpus_files
), n AS (
  SELECT path, folder, TRY_CAST(digits AS BIGINT) AS number FROM f WHERE digits <> ''
)
SELECT path, folder, number FROM (
  SELECT *, row_number() OVER (PARTITION BY folder ORDER BY path COLLATE "binary") AS rn
  FROM n WHERE number >= 4000 AND number < 4250) WHERE rn <= 250
