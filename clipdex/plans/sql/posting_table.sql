-- uses: object_pairs, scored_pairs
SELECT object_type, document_id, instances, coalesce(scored, 0) AS scored_instances, confidence_sum
FROM (SELECT object_type, document_id, count(*) AS instances FROM object_pairs GROUP BY ALL)
LEFT JOIN (
    SELECT object_type, document_id, count(*) AS scored, sum(confidence::DOUBLE) AS confidence_sum
    FROM scored_pairs
    GROUP BY ALL
) USING (object_type, document_id)
