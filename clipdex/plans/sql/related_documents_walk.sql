-- uses: detected_postings
WITH RECURSIVE links AS (
    SELECT true AS from_type, object_type AS source, document_id AS target, type_size AS degree
    FROM detected_postings
    UNION ALL SELECT false, document_id, object_type, document_size FROM detected_postings
), masses AS (
    SELECT 0 AS moves, true AS is_type, 'dumpster' AS node, 1::DOUBLE AS mass
    UNION ALL
    -- The masses sum to 1, so sending 0.15 of each to the start type gives it 0.15.
    SELECT moves + 1, sent.is_type, sent.node, sum(sent.share * mass / degree)
    FROM (
        SELECT moves, mass, degree,
               unnest([{is_type: NOT is_type, node: target, share: 0.85::DOUBLE},
                       {is_type: true, node: 'dumpster', share: 0.15::DOUBLE}]) AS sent
        FROM masses JOIN links ON source = node AND from_type = is_type
        WHERE moves < 20
    )
    GROUP BY ALL
)
SELECT node AS document_id, mass AS score,
       node IN (SELECT document_id FROM detected_postings WHERE object_type = 'dumpster')
           AS holds_type
FROM masses
WHERE moves = 20 AND NOT is_type
