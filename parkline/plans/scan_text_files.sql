-- Readable corpus files with their document ids, text copied exactly.
SELECT -1 - ('0x' || substr(md5(CASE WHEN starts_with(path, '/corpus/reviews/')
                                     THEN substr(path, 17) ELSE path END), 1, 15))::BIGINT AS doc_id,
       path, text
FROM corpus_files WHERE text IS NOT NULL
