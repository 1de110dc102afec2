-- uses: tidy_queries, placed_detections
WITH holdings AS (
    SELECT threshold, document_id, list(DISTINCT object_type) AS held
    FROM (SELECT DISTINCT threshold FROM tidy_queries)
    JOIN placed_detections ON coalesce(confidence, 0) >= threshold
    WHERE NOT isnan(coalesce(confidence, 0))
    GROUP BY ALL
)
SELECT query_id, document_id
FROM tidy_queries JOIN holdings USING (threshold)
WHERE CASE verb
    WHEN 'search' THEN len(wanted) = 1 AND list_has_any(held, wanted)
    WHEN 'and' THEN len(wanted) > 0 AND list_has_all(held, wanted)
    WHEN 'or' THEN list_has_any(held, wanted)
    WHEN 'not' THEN (len(wanted) = 0 OR list_has_any(held, wanted))
                    AND NOT list_has_any(held, unwanted)
END
