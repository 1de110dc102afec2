-- uses: line_classes, record_document_ids
SELECT feed, landed_at::DATE AS landed_on, count(*) AS total_lines,
       count(*) FILTER (line_class = 'blank') AS blank_lines,
       count(*) FILTER (line_class = 'malformed') AS malformed_lines,
       count(*) FILTER (line_class = 'wrong_shape') AS wrong_shape_lines,
       count(*) FILTER (line_class = 'bad_confidence') AS bad_confidence_lines,
       count(*) FILTER (candidate_count = 0) AS unknown_id_lines,
       count(*) FILTER (line_class = 'good' AND line_id > first_line_id) AS resent_lines
FROM (SELECT *, min(line_id) OVER (PARTITION BY feed, raw_line) AS first_line_id
      FROM detection_lines)
JOIN line_classes USING (line_id)
LEFT JOIN record_document_ids USING (line_id)
GROUP BY ALL
