-- uses: requests, request_hits, loaded_lists, index_totals
WITH found AS (
    SELECT prompt_id, call_id, count(*) AS hits,
           string_agg(document_id, ',' ORDER BY document_id) AS hit_text
    FROM request_hits
    GROUP BY ALL
), described AS (
    SELECT index_file, string_agg(object_type, ', ' ORDER BY object_type) AS list_text,
           string_agg(object_type || ': ' || len(ids), '; ' ORDER BY len(ids) DESC, first_line_id)
               AS stats_text
    FROM loaded_lists
    GROUP BY ALL
)
SELECT r.prompt_id, r.call_id, verb, total_object_types AS type_count,
       CASE WHEN verb IN ('search', 'and', 'or', 'not') THEN coalesce(hits, 0)
            WHEN verb = 'list' THEN total_object_types
            WHEN verb = 'stats' THEN total_documents END AS answer_count,
       CASE WHEN verb IN ('search', 'and', 'or', 'not') THEN coalesce(hit_text, '')
            WHEN verb = 'list' THEN coalesce(list_text, '')
            WHEN verb = 'stats' THEN coalesce(stats_text, '') END AS answer
FROM requests r
LEFT JOIN index_totals USING (index_file)
LEFT JOIN described USING (index_file)
LEFT JOIN found f ON f.call_id = r.call_id AND f.prompt_id IS NOT DISTINCT FROM r.prompt_id
