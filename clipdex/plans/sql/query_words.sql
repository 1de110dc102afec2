SELECT query_id, regexp_extract_all(lower(coalesce(query_text, '')), '[\pL\pN]+') AS wanted,
       regexp_extract_all(lower(coalesce(excluded_text, '')), '[\pL\pN]+') AS unwanted
FROM word_queries
