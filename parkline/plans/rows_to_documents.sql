-- One document per attraction: name, a space, then the description or nothing.
SELECT id AS doc_id, name || ' ' || coalesce(description, '') AS text FROM attractions
