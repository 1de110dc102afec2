-- uses: placed_detections
SELECT object_type, document_id, count(*) AS instances,
       count(*) OVER (PARTITION BY object_type) AS type_size,
       count(*) OVER (PARTITION BY document_id) AS document_size
FROM placed_detections
GROUP BY object_type, document_id
