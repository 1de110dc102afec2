-- uses: loaded_lists
SELECT object_type, row_number() OVER (ORDER BY object_type) AS place,
       count(*) OVER () AS type_count, count(*) AS file_count
FROM loaded_lists
GROUP BY object_type
