-- uses: object_pairs
SELECT (SELECT count(*) FROM detection_lines) AS input_lines,
       count(DISTINCT object_type) AS object_types,
       count(*) AS total_pairs,
       count(DISTINCT document_id) AS unique_documents
FROM object_pairs
