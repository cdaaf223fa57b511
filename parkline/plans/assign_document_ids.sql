-- Negative document id of every corpus path, readable or not.
SELECT path,
       -1 - ('0x' || substr(md5(CASE WHEN starts_with(path, '/corpus/reviews/')
                                     THEN substr(path, 17) ELSE path END), 1, 15))::BIGINT AS doc_id
FROM corpus_files
