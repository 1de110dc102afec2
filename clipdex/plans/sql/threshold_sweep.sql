-- uses: scored_objects
SELECT object_type, tenths::INT AS tenths,
       count(*) FILTER (confidence >= tenths / 10) AS total_instances,
       count(DISTINCT document_id) FILTER (confidence >= tenths / 10) AS document_count
FROM scored_objects, range(11) steps(tenths)
GROUP BY ALL
