-- Every indexed path after one polling pass, with the listing's time where it differs.
SELECT m.path, CASE WHEN l.path IS NOT NULL AND l.mtime <> m.mtime THEN l.mtime ELSE m.mtime END AS mtime
FROM corpus_files m LEFT JOIN file_listing l ON l.path = m.path
