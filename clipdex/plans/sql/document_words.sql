SELECT doc_id, word, count(*) AS occurrences
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word FROM documents)
GROUP BY ALL
