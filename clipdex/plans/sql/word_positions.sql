-- uses: note_words
SELECT word, note_id, count(*) AS occurrences,
       string_agg(position, ',' ORDER BY position) AS positions
FROM note_words
GROUP BY ALL
