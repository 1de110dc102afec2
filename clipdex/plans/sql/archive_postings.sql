-- uses: file_postings
SELECT DISTINCT object_type, document_id FROM file_postings
