-- Detections with a confidence from 0 to 1 and their latest decided verdict, or null.
-- uses: placed_detections
SELECT *
FROM placed_detections
LEFT JOIN (
    SELECT detection_id, arg_max(is_correct, (reviewed_at, review_id)) AS label
    FROM detection_reviews
    WHERE is_correct IS NOT NULL
    GROUP BY ALL
) USING (detection_id)
WHERE confidence BETWEEN 0 AND 1
