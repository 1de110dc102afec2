SELECT note_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
FROM (SELECT note_id, regexp_extract_all(lower(body), '[\pL\pN]+') AS words FROM clip_notes)
