-- uses: archive_postings
SELECT document_id FROM archive_postings WHERE object_type = 'person'
INTERSECT SELECT document_id FROM archive_postings WHERE object_type = 'vehicle'
