-- The distinct ids of the last accepted line of each file and type.
-- uses: split_index_lines
SELECT index_file, object_type, min(line_id) AS first_line_id,
       list_sort(list_distinct(arg_max(ids, line_id))) AS ids
FROM split_index_lines
WHERE object_type IS NOT NULL
GROUP BY ALL
