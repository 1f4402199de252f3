SELECT doc_id::VARCHAR AS request_id, coalesce(length(text), 0)::DOUBLE AS result
FROM documents
