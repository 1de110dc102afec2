-- uses: record_document_ids, object_pairs
WITH runs AS (
    SELECT document_id, min(detector_run) AS old_run, max(detector_run) AS new_run
    FROM record_document_ids JOIN detection_lines USING (line_id)
    WHERE document_id <> 'unknown'
    GROUP BY ALL
)
SELECT document_id, object_type,
       if(bool_or(detector_run = new_run), 'gained', 'lost') AS difference, old_run, new_run
FROM object_pairs JOIN detection_lines USING (line_id) JOIN runs USING (document_id)
GROUP BY document_id, object_type, old_run, new_run
HAVING bool_or(detector_run = old_run) <> bool_or(detector_run = new_run)
