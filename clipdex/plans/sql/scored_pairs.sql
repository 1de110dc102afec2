-- uses: scored_objects
SELECT line_id, object_type, document_id, narrowed AS confidence FROM scored_objects
