-- uses: tidy_queries, detected_postings
WITH documents AS (
    SELECT document_id, list(object_type) AS held FROM detected_postings GROUP BY ALL
), scored AS (
    SELECT query_id, document_id,
           sum(if(list_contains(wanted, object_type),
                  (1 + ln(instances)) * ln((SELECT count(*) FROM documents) / type_size),
                  0)) AS score
    FROM (
        SELECT query_id, wanted, document_id
        FROM tidy_queries, documents
        WHERE CASE verb
            WHEN 'search' THEN len(wanted) = 1 AND list_has_any(held, wanted)
            WHEN 'and' THEN len(wanted) > 0 AND list_has_all(held, wanted)
            WHEN 'or' THEN list_has_any(held, wanted)
            WHEN 'not' THEN (len(wanted) = 0 OR list_has_any(held, wanted))
                            AND NOT list_has_any(held, unwanted)
        END
    )
    JOIN detected_postings USING (document_id)
    GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, document_id)::INT
           AS place,
       document_id, score
FROM scored
QUALIFY place <= 10
