-- uses: line_classes, object_pairs, scored_pairs
WITH builds AS (
    SELECT feed, build_mode,
           min(line_id) FILTER (line_class = 'wrong_shape'
                                OR (line_class = 'bad_confidence' AND build_mode = 'stats'))
               AS first_bad_line_id
    FROM detection_lines JOIN line_classes USING (line_id), unnest(['plain', 'stats']) m(build_mode)
    GROUP BY ALL
), sizes AS (
    SELECT feed, build_mode, count(DISTINCT object_type) AS types,
           count(DISTINCT (object_type, document_id)) AS links
    FROM (SELECT *, 'plain' AS build_mode FROM object_pairs
          UNION ALL BY NAME SELECT *, 'stats' AS build_mode FROM scored_pairs)
    JOIN detection_lines USING (line_id)
    GROUP BY ALL
)
SELECT feed, build_mode,
       if(first_bad_line_id IS NULL, 'completed', 'aborted') AS status,
       first_bad_line_id,
       if(first_bad_line_id IS NULL, coalesce(types, 0), NULL) AS object_types,
       if(first_bad_line_id IS NULL, coalesce(links, 0), NULL) AS postings
FROM builds LEFT JOIN sizes USING (feed, build_mode)
