-- uses: placed_detections
SELECT p.detection_id, document_id, v.detection_id AS vehicle_detection_id,
       epoch_us(v.seen_at) - epoch_us(p.seen_at) AS gap_micros
FROM placed_detections p JOIN placed_detections v USING (document_id)
WHERE p.object_type = 'person' AND v.object_type = 'vehicle' AND abs(gap_micros) <= 60000000
QUALIFY row_number() OVER (PARTITION BY p.detection_id ORDER BY abs(gap_micros), v.detection_id) = 1
