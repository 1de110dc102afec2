-- uses: object_pairs
SELECT DISTINCT object_type, document_id,
       regexp_matches(object_type, unsafe) AS unsafe_type,
       regexp_matches(document_id, unsafe || '|,') AS unsafe_id
FROM (SELECT DISTINCT object_type, document_id,
             '^$|^[#\x85\pZ]|[\x85\pZ]$|["\\\x00-\x1f]' AS unsafe
      FROM object_pairs)
WHERE unsafe_type OR unsafe_id
