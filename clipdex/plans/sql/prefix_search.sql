-- uses: query_words, note_words
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY note_count DESC, word)::INT AS place,
       word, note_count
FROM query_words
JOIN (SELECT word, count(DISTINCT note_id) AS note_count FROM note_words GROUP BY ALL)
    ON starts_with(word, wanted[-1])
QUALIFY place <= 10
