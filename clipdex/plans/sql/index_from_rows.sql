SELECT object_type, string_agg(DISTINCT document, ',' ORDER BY document) AS documents,
       avg(coalesce(try_cast(score AS FLOAT), 'Infinity'::FLOAT)::DOUBLE) AS avg_confidence,
       count(*) AS total_instances
FROM (SELECT DISTINCT detection_id, object_type, coalesce(document_id, 'unknown') AS document,
             coalesce(confidence, 0) AS score
      FROM detections)
WHERE object_type <> '' AND score >= 0.5 AND NOT isnan(score)
GROUP BY ALL
