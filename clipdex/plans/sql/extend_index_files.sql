-- uses: loaded_lists, archive_postings, object_pairs
SELECT object_type,
       count(DISTINCT document_id) FILTER (is_old) AS old_count,
       count(DISTINCT document_id) - old_count AS added_count,
       coalesce(string_agg(DISTINCT document_id, ',' ORDER BY document_id), '') AS documents
FROM (SELECT object_type, document_id, true AS is_old FROM archive_postings
      UNION ALL SELECT object_type, NULL, true FROM loaded_lists
      UNION ALL SELECT object_type, document_id, false FROM object_pairs)
GROUP BY object_type
