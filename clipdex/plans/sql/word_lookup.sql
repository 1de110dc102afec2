-- uses: note_words
SELECT note_id, count(*) AS occurrences FROM note_words WHERE word = 'spark' GROUP BY ALL
