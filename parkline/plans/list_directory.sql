-- The first 249 files directly inside /corpus/reviews/train/neg, in path order.
SELECT path, mtime FROM corpus_files
WHERE starts_with(path, '/corpus/reviews/train/neg/') AND NOT contains(substr(path, 27), '/')
ORDER BY path COLLATE "binary" LIMIT 249
