-- uses: detected_postings
WITH spelled AS (
    SELECT *, lower(nfc_normalize(regexp_replace(
        object_type, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))) AS folded
    FROM detected_postings
), forms AS (
    SELECT folded, first(object_type ORDER BY type_size DESC, object_type) AS preferred_type,
           count(DISTINCT document_id) AS form_size
    FROM spelled
    GROUP BY ALL
    HAVING count(DISTINCT object_type) > 1
)
SELECT DISTINCT object_type, folded, type_size AS document_count, preferred_type,
       form_size - type_size AS missed_documents
FROM spelled JOIN forms USING (folded)
