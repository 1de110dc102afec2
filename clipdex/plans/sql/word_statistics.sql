-- uses: document_words
SELECT word, count(*) AS document_count, sum(occurrences)::BIGINT AS occurrences,
       max(occurrences) AS max_occurrences,
       ln((SELECT count(DISTINCT doc_id) FROM document_words) / count(*)) AS idf
FROM document_words
GROUP BY word
