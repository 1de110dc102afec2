-- uses: loaded_lists, archive_postings
SELECT object_type, count(document_id) AS document_count,
       row_number() OVER (ORDER BY count(document_id) DESC, first_line_id) AS place,
       (SELECT count(DISTINCT document_id) FROM archive_postings) AS total_documents
FROM (SELECT object_type, min(first_line_id) AS first_line_id FROM loaded_lists GROUP BY ALL)
LEFT JOIN archive_postings USING (object_type)
GROUP BY object_type, first_line_id
