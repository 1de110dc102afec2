-- uses: batch_search
SELECT watch_id, document_id, count(*) AS clause_count
FROM batch_search JOIN saved_queries q USING (query_id)
GROUP BY watch_id, document_id
HAVING count(*) = (SELECT count(*) FROM saved_queries w WHERE w.watch_id = q.watch_id)
