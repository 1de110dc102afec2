-- uses: query_words, note_words
SELECT query_id, note_id, len(list_intersect(wanted, held))::INT AS matched_words,
       len(wanted) > 0 AND list_has_all(held, wanted) AS has_all
FROM query_words, (SELECT note_id, list(DISTINCT word) AS held FROM note_words GROUP BY ALL)
WHERE (len(wanted) = 0 OR list_has_any(held, wanted)) AND NOT list_has_any(held, unwanted)
