-- uses: loaded_stats, loaded_lists
SELECT index_file, object_type,
       CASE WHEN i.ids IS NULL THEN 'only_in_stats'
            WHEN s.ids IS NULL THEN 'only_in_index'
            ELSE 'documents_differ' END AS finding,
       len(list_distinct(list_concat(s.ids, i.ids))) - coalesce(len(i.ids), 0) AS stats_only_count,
       len(list_distinct(list_concat(s.ids, i.ids))) - coalesce(len(s.ids), 0) AS index_only_count
FROM loaded_stats s FULL JOIN loaded_lists i USING (index_file, object_type)
WHERE s.ids IS DISTINCT FROM i.ids AND index_file IN (SELECT index_file FROM stats_lines)
