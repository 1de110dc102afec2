-- Every pair of types that some document holds together.
-- uses: detected_postings
SELECT a.object_type AS type_a, b.object_type AS type_b, a.type_size AS size_a,
       b.type_size AS size_b, count(*) AS both_count,
       count(*) / (a.type_size + b.type_size - count(*)) AS jaccard
FROM detected_postings a JOIN detected_postings b USING (document_id)
WHERE a.object_type < b.object_type
GROUP BY a.object_type, b.object_type, a.type_size, b.type_size
