-- uses: type_pairs, detected_postings
SELECT type_a, type_b, both_count, jaccard,
       both_count * (SELECT count(DISTINCT document_id) FROM detected_postings) / (size_a * size_b)
           AS lift
FROM type_pairs
WHERE both_count >= 5
