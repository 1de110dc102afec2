-- uses: object_pairs
SELECT object_type, chunk_no, string_agg(document_id, ',' ORDER BY document_id) AS documents
FROM (
    SELECT *,
           (row_number() OVER (PARTITION BY object_type ORDER BY document_id) - 1) // 10000
               AS chunk_no
    FROM (SELECT DISTINCT object_type, document_id FROM object_pairs)
    QUALIFY dense_rank() OVER (ORDER BY object_type) <= 20
)
GROUP BY ALL
