-- uses: archive_postings
WITH RECURSIVE renames AS (
    SELECT document_id AS source, arg_max(new_document_id, (changed_at, change_id)) AS target
    FROM document_changes
    WHERE change_kind = 'rename' AND new_document_id <> document_id
    GROUP BY ALL
), paths AS (
    SELECT source AS document_id, target AS reached, [source] AS passed FROM renames
    UNION ALL
    SELECT document_id, target, list_append(passed, source)
    FROM paths JOIN renames ON source = reached
    WHERE NOT list_contains(passed, reached)
)
SELECT document_id,
       if(list_contains(passed, reached), document_id, reached) AS final_id,
       if(list_contains(passed, reached), NULL, len(passed)::INT) AS hops,
       list_contains(passed, reached) AS cyclic,
       (SELECT count(*) FROM archive_postings a WHERE a.document_id = paths.document_id)
           AS type_count
FROM paths
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY len(passed) DESC) = 1
