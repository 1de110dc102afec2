-- uses: archive_postings
SELECT DISTINCT document_id FROM archive_postings
