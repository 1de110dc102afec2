-- uses: searched_terms, loaded_lists
WITH pairs AS (
    SELECT index_file, term, object_type AS suggestion, len(ids) AS document_count,
           array_to_string(list_distinct(
               regexp_extract_all(lower(term) || lower(object_type), '[^\x00-\x7f]')), '') AS wide
    FROM (SELECT DISTINCT index_file, term FROM searched_terms WHERE is_miss)
    JOIN loaded_lists USING (index_file)
    WHERE len(ids) > 0
), measured AS (
    -- levenshtein counts bytes, so each wider character is first swapped for a control character.
    SELECT *, array_to_string([chr(code::INT) FOR code IN range(1, 32)], '') AS narrow,
           levenshtein(translate(lower(term), wide, narrow),
                       translate(lower(suggestion), wide, narrow))::INT AS distance
    FROM pairs
)
SELECT index_file, term,
       row_number() OVER (PARTITION BY index_file, term
                          ORDER BY distance, document_count DESC, suggestion)::INT AS place,
       suggestion, distance
FROM measured
WHERE distance <= 2
QUALIFY place <= 3
