-- uses: query_words, note_words
SELECT query_id, note_id, count(*) AS occurrences, min(position)::INT AS first_position
FROM query_words
JOIN note_words ON word = wanted[1]
JOIN (SELECT note_id, list(word ORDER BY position) AS words FROM note_words GROUP BY ALL)
    USING (note_id)
WHERE words[position:position + len(wanted) - 1] = wanted
GROUP BY ALL
