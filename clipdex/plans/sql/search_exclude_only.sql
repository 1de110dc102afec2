-- uses: archive_postings
SELECT document_id FROM archive_postings
EXCEPT SELECT document_id FROM archive_postings WHERE object_type = 'door'
