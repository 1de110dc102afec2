WITH split AS (
    SELECT DISTINCT prompt_id,
           regexp_extract_all(coalesce(raw_line, ''), '[^\t-\r\x1c-\x1f\x85\pZ]+') AS pieces,
           lower(pieces[1]) AS command
    FROM prompt_lines
)
SELECT prompt_id,
       CASE WHEN len(pieces) = 0 THEN 'blank'
            WHEN command IN ('quit', 'exit') THEN 'quit'
            WHEN command IN ('help', 'list', 'stats') THEN command
            WHEN command = 'search' AND len(pieces) = 2 THEN command
            WHEN command IN ('and', 'or') AND len(pieces) > 1 THEN command
            WHEN command = 'not' AND len(pieces) = 3 THEN command
            ELSE 'invalid' END AS verb,
       CASE WHEN verb IN ('search', 'and', 'or') THEN pieces[2:]
            WHEN verb = 'not' AND pieces[2] <> '-' THEN string_split(pieces[2], ',')
            ELSE [] END AS include_types,
       if(verb = 'not' AND pieces[3] <> '-', string_split(pieces[3], ','), []) AS exclude_types
FROM split
