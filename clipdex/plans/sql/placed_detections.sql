-- Each detection that has a document and a type, once.
SELECT DISTINCT * FROM detections WHERE document_id IS NOT NULL AND object_type <> ''
