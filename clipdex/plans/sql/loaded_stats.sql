-- The last data line of each statistics file and type.
WITH matched AS (
    SELECT line_id, index_file, regexp_extract(
        raw_line,
        '(?s)^((?:"(?:[^"\\]|\\.)*"|[^,"])*),((?:"(?:[^"\\]|\\.)*"|[^,"])*),([^,]*),([^,]*)$',
        ['a', 'b', 'c', 'd']) AS m
    FROM stats_lines
), unquoted AS (
    SELECT line_id, index_file,
           [if(f LIKE '"%"', regexp_replace(f[2:-2], '(?s)\\(.)', '\1', 'g'), f)
            FOR f IN [m.a, m.b, m.c, m.d]] AS fields
    FROM matched
)
SELECT index_file, fields[1] AS object_type,
       list_sort(list_distinct(if(fields[2] = '', [], string_split(fields[2], ',')))) AS ids,
       try_cast(fields[3] AS DOUBLE) AS mean, try_cast(fields[4] AS BIGINT) AS instances
FROM unquoted
WHERE regexp_full_match(fields[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity')
  AND regexp_full_match(fields[4], '\d+') AND instances > 0
QUALIFY row_number() OVER (PARTITION BY index_file, fields[1] ORDER BY line_id DESC) = 1
