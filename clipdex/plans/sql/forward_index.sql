-- uses: file_postings
SELECT document_id, count(DISTINCT object_type) AS type_count,
       array_to_string(list_sort(list(DISTINCT object_type)), chr(9)) AS object_types,
       count(DISTINCT index_file) AS file_count
FROM file_postings
GROUP BY ALL
