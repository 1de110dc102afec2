-- uses: split_index_lines, file_postings
WITH lost AS (
    SELECT index_file, object_type, unnest(ids) FROM split_index_lines
    EXCEPT SELECT * FROM file_postings
)
SELECT index_file, count(*) AS total_lines,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT is_blank AND object_type IS NULL) AS skipped_lines,
       count(object_type) - count(DISTINCT object_type) AS replaced_lines,
       count(*) FILTER (ids <> list_sort(list_distinct(ids))) AS unordered_lines,
       (SELECT count(*) FROM lost WHERE lost.index_file = s.index_file) AS lost_postings
FROM split_index_lines s
GROUP BY index_file
