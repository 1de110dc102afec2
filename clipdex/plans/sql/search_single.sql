-- uses: archive_postings
SELECT document_id, row_number() OVER (ORDER BY document_id) AS place, count(*) OVER () AS hit_count
FROM archive_postings
WHERE object_type = 'person'
