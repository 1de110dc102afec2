-- uses: line_entries, line_objects
SELECT line_id,
       CASE
           WHEN text = '' THEN 'blank'
           WHEN NOT is_json THEN 'malformed'
           WHEN text NOT LIKE '{%' OR meta NOT LIKE '{%' OR types NOT LIKE '{%'
                OR line_id IN (SELECT line_id FROM line_objects WHERE NOT is_object)
               THEN 'wrong_shape'
           WHEN line_id IN (SELECT line_id FROM line_objects WHERE confidence IS NULL)
               THEN 'bad_confidence'
           ELSE 'good'
       END AS line_class
FROM line_entries
