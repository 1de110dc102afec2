-- The typed objects of good lines that reach a threshold of 0, before and after narrowing.
-- uses: line_objects, line_classes, record_document_ids
SELECT line_id, object_type, document_id, confidence,
       coalesce(try_cast(confidence AS FLOAT), 'Infinity'::FLOAT) AS narrowed
FROM line_objects JOIN record_document_ids USING (line_id) JOIN line_classes USING (line_id)
WHERE line_class = 'good' AND object_type IS NOT NULL AND confidence >= 0 AND NOT isnan(confidence)
