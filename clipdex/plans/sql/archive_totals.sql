-- uses: loaded_lists, archive_postings
SELECT (SELECT count(DISTINCT object_type) FROM loaded_lists) AS total_object_types,
       count(DISTINCT document_id) AS total_documents, count(*) AS total_postings
FROM archive_postings
