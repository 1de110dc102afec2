-- uses: archive_postings
SELECT DISTINCT document_id
FROM archive_postings
WHERE object_type IN ('person', 'door', 'dumpster')
