-- uses: detected_postings
WITH RECURSIVE needed AS (
    SELECT greatest(5, count(DISTINCT document_id) / 200) AS documents FROM detected_postings
), held AS (
    SELECT DISTINCT document_id, []::VARCHAR[] AS types FROM detected_postings
    UNION ALL
    SELECT document_id, list_append(types, object_type)
    FROM held JOIN detected_postings USING (document_id), needed
    WHERE len(types) = 0 OR object_type > types[-1]
    QUALIFY count(*) OVER (PARTITION BY types, object_type) >= needed.documents
)
SELECT array_to_string(types, ' & ') AS type_set, len(types)::INT AS set_size,
       count(*) AS document_count
FROM held
WHERE len(types) > 0
GROUP BY types
