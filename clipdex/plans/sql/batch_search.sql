-- uses: tidy_queries, archive_postings
SELECT query_id, document_id
FROM tidy_queries,
     (SELECT document_id, list(object_type) AS held FROM archive_postings GROUP BY ALL)
WHERE CASE verb
    WHEN 'search' THEN len(wanted) = 1 AND list_has_any(held, wanted)
    WHEN 'and' THEN len(wanted) > 0 AND list_has_all(held, wanted)
    WHEN 'or' THEN list_has_any(held, wanted)
    WHEN 'not' THEN (len(wanted) = 0 OR list_has_any(held, wanted))
                    AND NOT list_has_any(held, unwanted)
END
