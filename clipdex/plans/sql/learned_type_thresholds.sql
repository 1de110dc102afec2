-- uses: labelled_detections
WITH cuts AS (
    SELECT scope, min(confidence) AS cut
    FROM (
        SELECT scope, confidence
        FROM (SELECT *, unnest([object_type, NULL]) AS scope FROM labelled_detections)
        WHERE label IS NOT NULL
        WINDOW above AS (PARTITION BY scope ORDER BY confidence DESC)
        QUALIFY count(*) OVER above >= 20
            AND 10 * sum(label::INT) OVER above >= 9 * count(*) OVER above
    )
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(own.cut, overall.cut, 0) AS threshold,
           CASE WHEN own.cut IS NOT NULL THEN 'type' WHEN overall.cut IS NOT NULL THEN 'overall'
                ELSE 'default' END AS origin
    FROM labelled_detections
    LEFT JOIN cuts own ON own.scope = object_type
    LEFT JOIN cuts overall ON overall.scope IS NULL
)
SELECT object_type, threshold, origin,
       count(DISTINCT document_id) FILTER (confidence >= threshold) AS document_count
FROM judged
GROUP BY ALL
