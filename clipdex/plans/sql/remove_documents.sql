-- uses: loaded_lists, file_postings
WITH marked AS (
    SELECT *, document_id IN (SELECT document_id FROM document_changes WHERE change_kind = 'remove')
                  AS is_removed
    FROM file_postings
)
SELECT index_file, object_type, count(*) FILTER (is_removed) AS removed_count,
       string_agg(document_id, ',' ORDER BY document_id) FILTER (NOT is_removed) AS documents
FROM loaded_lists LEFT JOIN marked USING (index_file, object_type)
WHERE index_file IN (SELECT index_file FROM marked WHERE is_removed)
GROUP BY ALL
