-- uses: line_entries, line_objects, line_classes
WITH candidates AS (
    SELECT line_id, arg_min(entry.key, entry.id) AS first_key, count(DISTINCT entry.key) AS keys
    FROM line_entries, json_each(CASE WHEN meta LIKE '{%' THEN meta END) AS entry
    WHERE entry.key <> 'types' AND lower(entry.key) NOT IN ('other', 'person', 'vehicle')
    GROUP BY ALL
)
SELECT line_id,
       coalesce(first_key, 'unknown') AS document_id,
       coalesce(keys, 0)::INT AS candidate_count,
       coalesce(objects, 0)::INT AS object_count
FROM line_classes
LEFT JOIN candidates USING (line_id)
LEFT JOIN (SELECT line_id, count(*) AS objects FROM line_objects GROUP BY ALL) USING (line_id)
WHERE line_class IN ('good', 'bad_confidence')
