-- uses: loaded_lists
SELECT index_file, object_type, unnest(ids) AS document_id FROM loaded_lists
