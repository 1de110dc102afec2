-- uses: type_pairs, detected_postings
WITH RECURSIVE links AS (
    SELECT unnest([type_a, type_b]) AS one, unnest([type_b, type_a]) AS other
    FROM type_pairs
    WHERE both_count >= 2 AND 10 * both_count >= size_a + size_b - both_count
), reachable AS (
    SELECT object_type, object_type AS reached FROM detected_postings
    UNION
    SELECT object_type, other FROM reachable JOIN links ON one = reached
)
SELECT object_type, min(reached) AS group_name, count(*) AS group_size FROM reachable GROUP BY ALL
