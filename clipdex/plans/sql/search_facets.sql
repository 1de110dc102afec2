-- uses: batch_search, tidy_queries, archive_postings
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, object_type)::INT AS place,
       object_type, count(*) AS document_count, hit_count
FROM (SELECT *, count(*) OVER (PARTITION BY query_id) AS hit_count FROM batch_search)
JOIN archive_postings USING (document_id)
JOIN tidy_queries USING (query_id)
WHERE NOT list_contains(wanted, object_type)
GROUP BY query_id, object_type, hit_count
QUALIFY place <= 5
