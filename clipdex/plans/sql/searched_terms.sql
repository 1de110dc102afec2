-- One row per request and distinct term.
-- uses: requests, loaded_lists
SELECT t.index_file, term, l.object_type IS NULL AS is_miss
FROM (SELECT index_file, unnest(list_distinct(wanted || unwanted)) AS term FROM requests) t
LEFT JOIN loaded_lists l ON l.index_file = t.index_file AND l.object_type = t.term
