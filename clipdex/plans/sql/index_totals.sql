-- uses: loaded_lists, file_postings
SELECT index_file,
       (SELECT count(*) FROM loaded_lists l WHERE l.index_file = f.index_file)
           AS total_object_types,
       count(DISTINCT document_id) AS total_documents,
       count(document_id) AS total_postings
FROM (SELECT DISTINCT index_file FROM index_lines) f
LEFT JOIN file_postings USING (index_file)
GROUP BY f.index_file
