-- uses: object_pairs
SELECT object_type, (place - 1) // 500 AS chunk_no, count(*)::INT AS document_count,
       min(document_id) AS first_document, max(document_id) AS last_document,
       string_agg(document_id, ',' ORDER BY document_id) AS documents
FROM (
    SELECT *, row_number() OVER (PARTITION BY object_type ORDER BY document_id) AS place
    FROM (SELECT DISTINCT object_type, document_id FROM object_pairs)
)
GROUP BY ALL
