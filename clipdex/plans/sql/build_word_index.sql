-- uses: document_words
SELECT word, count(*) AS document_count, string_agg(doc_id, ',' ORDER BY doc_id) AS documents
FROM document_words
GROUP BY ALL
