-- uses: placed_detections
SELECT object_type,
       row_number() OVER (PARTITION BY object_type
                          ORDER BY max(confidence) DESC, count(*) DESC, document_id)::INT AS place,
       document_id, max(confidence) AS best_confidence, count(*) AS instances
FROM placed_detections
WHERE confidence BETWEEN 0 AND 1
GROUP BY object_type, document_id
QUALIFY place <= 5
