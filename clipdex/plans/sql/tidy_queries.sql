-- The saved queries with a lower-case verb and without nulls in their lists and threshold.
SELECT query_id, watch_id, lower(verb) AS verb,
       [t FOR t IN coalesce(include_types, []) IF t IS NOT NULL] AS wanted,
       [t FOR t IN coalesce(exclude_types, []) IF t IS NOT NULL] AS unwanted,
       coalesce(min_confidence, 0) AS threshold
FROM saved_queries
