SELECT doc_id::VARCHAR AS request_id,
    length(text)::INTEGER AS foo_length,
    coalesce(length(text), 0)::DOUBLE AS result
FROM documents
