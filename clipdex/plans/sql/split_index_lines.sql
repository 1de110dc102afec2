-- Each line of an index file with, if it is accepted, its type and its ids as written.
SELECT line_id, index_file, fields = [''] AS is_blank,
       if(len(fields) > 1, fields[1], NULL) AS object_type,
       if(fields[2] = '', [], string_split(fields[2], ',')) AS ids
FROM (
    SELECT *, string_split(regexp_replace(
        coalesce(raw_line, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ), chr(9)) AS fields
    FROM index_lines
)
