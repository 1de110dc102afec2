-- uses: object_pairs
SELECT row_number() OVER (ORDER BY count(*) DESC, object_type)::INT AS place,
       object_type, count(*) AS pair_count
FROM object_pairs
GROUP BY object_type
QUALIFY place <= 20
