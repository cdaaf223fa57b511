-- Every path of the manifest or the listing, labelled by comparing modification times.
SELECT coalesce(m.path, l.path) AS path,
       CASE WHEN m.path IS NULL THEN 'new' WHEN l.path IS NULL THEN 'missing'
            WHEN m.mtime = l.mtime THEN 'unchanged' ELSE 'modified' END AS status,
       m.mtime AS old_mtime, l.mtime AS new_mtime
FROM corpus_files m FULL JOIN file_listing l ON m.path = l.path
