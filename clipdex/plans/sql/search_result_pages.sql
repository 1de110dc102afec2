-- uses: batch_search
SELECT query_id, (place - 1) // 100 + 1 AS page_no,
       coalesce(string_agg(document_id, ',' ORDER BY document_id), '') AS documents,
       count(document_id)::INT AS page_hits, total_hits
FROM (
    SELECT query_id, document_id,
           row_number() OVER (PARTITION BY query_id ORDER BY document_id) AS place,
           count(document_id) OVER (PARTITION BY query_id) AS total_hits
    FROM saved_queries LEFT JOIN batch_search USING (query_id)
)
GROUP BY ALL
