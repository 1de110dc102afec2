-- uses: archive_postings
WITH numbered AS (
    SELECT object_type, dense_rank() OVER (ORDER BY document_id) AS number,
           (row_number() OVER (PARTITION BY object_type ORDER BY document_id) - 1) // 128
               AS block_no
    FROM archive_postings
), gaps AS (
    SELECT *, number - lag(number) OVER (PARTITION BY object_type, block_no ORDER BY number) AS gap
    FROM numbered
)
SELECT object_type, block_no, min(number) AS first_number, count(*)::INT AS document_count,
       coalesce(string_agg(array_to_string(
           [printf('%02x', (gap >> bits) % 128 + if(gap >> bits >= 128, 128, 0))
            FOR bits IN range(0, 63, 7) IF gap >> bits > 0], ''), '' ORDER BY number), '')
           AS gaps_hex
FROM gaps
GROUP BY ALL
