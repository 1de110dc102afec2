-- uses: query_words, note_words, placed_detections
WITH sighted AS (
    SELECT document_id, count(*) AS sightings
    FROM placed_detections
    WHERE object_type = 'person' AND confidence >= 0.5 AND NOT isnan(confidence)
    GROUP BY ALL
)
SELECT query_id, document_id, count(*) AS note_count, sightings
FROM (SELECT note_id, list(DISTINCT word) AS held FROM note_words GROUP BY ALL)
JOIN clip_notes USING (note_id)
JOIN sighted USING (document_id)
JOIN query_words ON len(wanted) > 0 AND list_has_all(held, wanted)
GROUP BY ALL
