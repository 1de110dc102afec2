-- uses: loaded_lists
SELECT index_file, object_type, len(ids) AS document_count,
       if(len(ids) > 0, array_to_string(ids, ','), NULL) AS documents
FROM loaded_lists
