-- uses: line_objects, record_document_ids
SELECT line_id, object_type, document_id
FROM line_objects JOIN record_document_ids USING (line_id)
WHERE object_type IS NOT NULL
