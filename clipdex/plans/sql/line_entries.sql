-- Each stripped line, whether it is strict JSON, and its last meta and types values.
WITH stripped AS (
    SELECT line_id,
           regexp_replace(coalesce(raw_line, ''),
                          '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS text
    FROM detection_lines
), checked AS (
    -- json_valid also accepts trailing commas and any spelling of inf and nan.
    SELECT line_id, text,
           json_valid(text) AND NOT regexp_matches(
               regexp_replace(text, '"(?:[^"\\]|\\.)*"|true|false|null|Infinity', '0', 'g'),
               ',\s*[\]}]|-NaN|[Iin]|NA') AS is_json
    FROM stripped
)
SELECT line_id, text, is_json,
       coalesce(arg_max(entry.value, entry.id) FILTER (entry.key = 'meta'), '{}') AS meta,
       coalesce(arg_max(entry.value, entry.id) FILTER (entry.key = 'types'), '{}') AS types
FROM checked
LEFT JOIN json_each(CASE WHEN is_json AND text LIKE '{%' THEN text END) AS entry ON true
GROUP BY ALL
