-- uses: placed_detections
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY feed, document_id) AS size
    FROM (SELECT DISTINCT feed, document_id, object_type FROM placed_detections)
), pairs AS (
    SELECT feed, a.document_id, b.document_id AS similar_id,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b USING (feed, object_type)
    WHERE a.document_id <> b.document_id
    GROUP BY feed, a.document_id, b.document_id, a.size, b.size
)
SELECT feed, document_id,
       row_number() OVER (PARTITION BY feed, document_id ORDER BY similarity DESC, similar_id)::INT
           AS place,
       similar_id, similarity
FROM pairs
WHERE similarity >= 0.5
QUALIFY place <= 3
