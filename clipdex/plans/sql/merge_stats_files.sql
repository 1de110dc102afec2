-- uses: loaded_stats
SELECT object_type, count(*) AS file_count,
       len(list_distinct(flatten(list(ids)))) AS document_count,
       sum(instances)::BIGINT AS total_instances,
       sum(mean * instances) / sum(instances) AS avg_confidence
FROM loaded_stats
GROUP BY ALL
