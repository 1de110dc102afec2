-- Each entry of a line's types: whether it is an object, and its usable type and confidence.
-- uses: line_entries
WITH objects AS (
    SELECT line_id, entry.key AS object_id, arg_max(entry.value, entry.id) AS content
    FROM line_entries, json_each(CASE WHEN types LIKE '{%' THEN types END) AS entry
    GROUP BY ALL
), fields AS (
    SELECT line_id, object_id, content LIKE '{%' AS is_object,
           arg_max(field.value, field.id) FILTER (field.key = 'type') AS kind,
           coalesce(arg_max(field.value, field.id) FILTER (field.key = 'confidence'), '0') AS score
    FROM objects
    LEFT JOIN json_each(CASE WHEN content LIKE '{%' THEN content END) AS field ON true
    GROUP BY ALL
)
SELECT line_id, is_object,
       CASE WHEN kind::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')
            THEN kind ->> '$' END AS object_type,
       CASE score::VARCHAR
           WHEN 'true' THEN 1
           WHEN 'false' THEN 0
           ELSE try_cast(regexp_extract(
               score ->> '$',
               '(?i)^[\t-\r\x1c-\x1f\x85\pZ]*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?'
                   || '|inf|infinity|nan))[\t-\r\x1c-\x1f\x85\pZ]*$',
               1) AS DOUBLE)
       END AS confidence
FROM fields
