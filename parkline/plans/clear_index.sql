-- A cleared index has no rows.
SELECT NULL::VARCHAR AS term, NULL::BIGINT AS doc_id, NULL::BIGINT AS freq WHERE false
