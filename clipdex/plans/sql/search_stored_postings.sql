-- uses: object_pairs
SELECT document_id FROM object_pairs WHERE object_type = 'person'
INTERSECT SELECT document_id FROM object_pairs WHERE object_type = 'vehicle'
